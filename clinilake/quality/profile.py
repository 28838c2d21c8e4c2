"""Column-level profiling of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.frames import literal_frame, union_all
from clinilake.schema import STORED_TABLES, TABLES
from clinilake.sources.warehouse import Source, Warehouse

_COLUMNS = [
    (table, field.name, field.dataType.simpleString())
    for table in STORED_TABLES
    for field in TABLES[table].schema
]


def _unpivot_table(wh: Warehouse, table: str) -> DataFrame:
    """Unpivot to one row per cell, with its column index and its value in ``text`` or ``number``."""
    stack_args = []
    for column_no, (table_name, column, data_type) in enumerate(_COLUMNS):
        if table_name == table:
            value, null = F.col(column), F.lit(None)
            text, number = (value, null) if data_type == "string" else (null, value)
            stack_args += [F.lit(column_no), text.cast("string"), number.cast("bigint")]
    stacked = F.stack(F.lit(len(TABLES[table].columns)), *stack_args)
    return wh[table].select(stacked.alias("column_no", "text", "number"))


def table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each stored table's schema, register it as a SQL view and profile its columns.

    Raises an error naming any column that is missing or has the wrong type. Distinct counts are
    exact.
    """
    wh = Warehouse(spark, source).verify().create_views()
    is_null = F.col("text").isNull() & F.col("number").isNull()
    profile = (
        union_all(_unpivot_table(wh, table) for table in STORED_TABLES)
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    metadata_rows = [(column_no, *column) for column_no, column in enumerate(_COLUMNS)]
    metadata = literal_frame(
        spark, metadata_rows, "column_no", "table_name", "column_name", "data_type"
    )
    return metadata.join(profile, "column_no", "left").fillna(0).drop("column_no")
