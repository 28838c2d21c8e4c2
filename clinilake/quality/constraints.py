"""Validate the declared primary and foreign keys as if all pending inserts had been applied.

Parquet enforces no constraints, so these jobs report the violations an unchecked load would cause.
Each reads all thirteen tables in one plan and returns a row per constraint, violated or not.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import lines
from clinilake.operators.frames import literal_frame, union_all
from clinilake.plans.messages import (
    insert_keys,
    inserts,
    message_foreign_keys,
    stored_keys,
    stored_foreign_keys,
)
from clinilake.schema import FOREIGN_KEYS, TABLES
from clinilake.sources.warehouse import Source, Warehouse

# Tables and foreign keys are encoded as integers for the shuffles and mapped to names at the end.
_TABLE_NUMBERS = {name: number for number, name in enumerate(TABLES)}


def _all_keys(wh: Warehouse, tables: Collection[str] = TABLES) -> DataFrame:
    """Return ``table_no`` and ``row_key`` for all stored and pending rows."""
    pending_keys = insert_keys(wh["intake"], tables).drop("message_id")
    keys = stored_keys(wh, tables).unionByName(pending_keys)
    table_no = lines.by_target_table(
        lambda spec: F.lit(_TABLE_NUMBERS[spec.name]), tables
    )
    return keys.select(table_no.alias("table_no"), "row_key")


def _fill_missing_tables(counts: DataFrame) -> DataFrame:
    primary_keys = [
        (number, name, TABLES[name].key) for name, number in _TABLE_NUMBERS.items()
    ]
    constraints = literal_frame(
        counts.sparkSession, primary_keys, "table_no", "table_name", "column_name"
    )
    return constraints.join(counts, "table_no", "left").fillna(0).drop("table_no")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows checked and null primary keys per table. The key is the only required column."""
    counts = (
        _all_keys(Warehouse(spark, source))
        .groupBy("table_no")
        .agg(
            F.count("*").alias("rows_checked"),
            F.count_if(F.col("row_key").isNull()).alias("violations"),
        )
    )
    return _fill_missing_tables(counts)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate primary key values per table, and the surplus rows that share them."""
    grouped_keys = _all_keys(Warehouse(spark, source)).groupBy("table_no", "row_key")
    duplicates = grouped_keys.agg(F.count("row_key").alias("holders")).filter(
        F.col("holders") > 1
    )
    counts = duplicates.groupBy("table_no").agg(
        F.count("*").alias("violations"),
        F.sum(F.col("holders") - 1).alias("surplus_rows"),
    )
    return _fill_missing_tables(counts)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned rows and distinct missing parent keys for each declared foreign key.

    Null foreign keys are not violations. References are aggregated by value before the join, so a
    hot key is looked up only once.
    """
    wh = Warehouse(spark, source)
    stored_refs = [
        stored_foreign_keys(wh[name], name)
        for name, spec in TABLES.items()
        if spec.links
    ]
    pending_refs = message_foreign_keys(inserts(wh["intake"]).filter("fits"))
    parent_numbers = F.lit([_TABLE_NUMBERS[fk.parent] for fk in FOREIGN_KEYS])
    parent_keys = _all_keys(wh, sorted({fk.parent for fk in FOREIGN_KEYS})).groupBy(
        "table_no", "row_key"
    )
    counts = (
        union_all([*stored_refs, pending_refs])
        .groupBy("link_no", F.col("parent_key").alias("row_key"))
        .agg(F.count("*").alias("children"))
        .withColumn("table_no", F.get(parent_numbers, "link_no"))
        .join(
            parent_keys.agg(F.count("*").alias("parents")),
            ["table_no", "row_key"],
            "left",
        )
        .filter(F.col("parents").isNull())
        .groupBy("link_no")
        .agg(F.sum("children").alias("violations"), F.count("*").alias("missing_keys"))
    )
    constraint_rows = [(number, *fk) for number, fk in enumerate(FOREIGN_KEYS)]
    column_names = ("link_no", "table_name", "column_name", "parent_table")
    constraints = literal_frame(spark, constraint_rows, *column_names)
    return constraints.join(counts, "link_no", "left").fillna(0).drop("link_no")
