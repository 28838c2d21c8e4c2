"""Apply delete requests while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import lines
from clinilake.functions.measures import zero_if_null
from clinilake.loading.keys import TABLE_KEY_COLUMNS
from clinilake.operators.frames import union_all
from clinilake.plans.messages import stored_keys, stored_foreign_keys
from clinilake.schema import FOREIGN_KEYS, TABLES
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse, write_tables

# No foreign key references the child tables, so their rows can always be deleted.
_CHILD_TABLES = ("appointment", "prescription_item", "payment")
_PARENT_TABLES = ("prescription", "patient")


def _exclude_keys(wh: Warehouse, table: str, keys: DataFrame) -> DataFrame:
    key = TABLES[table].key
    table_keys = keys.filter(F.col("target_table") == table).select(
        F.col("row_key").alias(key)
    )
    return wh[table].join(table_keys, key, "anti")


def restricted_deletes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process every delete request and write the five affected tables to ``output``.

    Appointments, items and payments are deleted first. A prescription or patient delete is then
    ``refused`` if any remaining row still references it; deletes do not cascade. An unknown key is
    reported as ``missing``.
    """
    wh = Warehouse(spark, source)
    tables = (*_CHILD_TABLES, *_PARENT_TABLES)
    is_request = (F.col("change_kind") == "delete") & lines.by_target_table(
        lines.fits, tables
    )
    requested = (
        wh["intake"].filter(is_request).select("target_table", lines.supplied_key())
    )
    requests = materialize(requested.toDF(*TABLE_KEY_COLUMNS).dropna().distinct())

    existing_keys = (
        stored_keys(wh, tables)
        .join(requests, TABLE_KEY_COLUMNS)
        .withColumn("is_stored", F.lit(True))
    )
    restricting_fks = [fk for fk in FOREIGN_KEYS if fk.parent in _PARENT_TABLES]
    references = [
        stored_foreign_keys(_exclude_keys(wh, name, requests), name, restricting_fks)
        for name in _CHILD_TABLES
    ]
    reference_counts = (
        union_all(references)
        .groupBy("parent", "parent_key")
        .count()
        .toDF(*TABLE_KEY_COLUMNS, "blockers")
        # With few requests, Spark pushes this join below the aggregation, minimizing the shuffle.
        .join(requests, TABLE_KEY_COLUMNS, "semi")
    )
    outcome = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("blockers") > 0, "refused")
        .otherwise("deleted")
    )
    blocking_rows = zero_if_null(F.when(F.col("is_stored"), F.col("blockers")))
    outcomes = materialize(
        requests.join(existing_keys, TABLE_KEY_COLUMNS, "left")
        .join(reference_counts, TABLE_KEY_COLUMNS, "left")
        .select(
            *TABLE_KEY_COLUMNS,
            outcome.alias("outcome"),
            blocking_rows.alias("blocking_rows")
        )
    )
    deleted = outcomes.filter(F.col("outcome") == "deleted")
    remaining = {name: _exclude_keys(wh, name, deleted) for name in tables}
    write_tables(spark, resolve_output_folder(spark, output), remaining)
    return outcomes.withColumnRenamed("target_table", "table_name")
