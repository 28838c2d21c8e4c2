"""Write a typed snapshot of the whole warehouse, or build one from another system's export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.loading.conform import QUARANTINE, conform_columns
from clinilake.operators.frames import null_cells, union_all
from clinilake.schema import STORED_TABLES, TABLES
from clinilake.sources.buckets import BucketSpec
from clinilake.sources.files import HadoopPath
from clinilake.sources.formats import FORMATS
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, write_tables

# The tables that the spend reports aggregate and join by prescription.
BUCKETED_TABLES = ("prescription", "prescription_item", "payment")


def write_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    replace: bool = True,
    buckets: int = 0,
) -> DataFrame:
    """Write every stored table to ``output`` and return statistics on the written tables.

    If ``output`` already holds a warehouse, ``replace`` chooses between replacing it and raising
    ``FileExistsError``. Readers keep seeing the old tables until all new ones are written.

    With ``buckets``, prescriptions, items and payments are each bucketed into that many files by
    ``prescription_id``; aim for a few hundred megabytes of items per file. Jobs that read
    ``output`` can then aggregate and join those tables without a shuffle. A bucket cannot be split,
    so a table in which one prescription would make its bucket too large is left unbucketed, and
    its joins are salted as usual.
    """
    folder = resolve_output_folder(spark, output)
    if not replace and len(Warehouse(spark, folder)):
        raise FileExistsError(f"{folder} already holds a warehouse")
    wh = Warehouse(spark, source).verify()
    tables = {name: wh[name] for name in reversed(STORED_TABLES)}
    bucket_specs = {
        name: BucketSpec("prescription_id", buckets)
        for name in BUCKETED_TABLES
        if buckets
    }
    written = write_tables(spark, folder, tables, buckets=bucket_specs)
    return union_all(
        _compute_table_stats(written[name], name) for name in STORED_TABLES
    )


def import_csv_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Build a warehouse from CSV files of any size, one ``<table>.csv`` file or folder per table.

    Columns are matched by position, so the header may use the source system's names. A row with a
    value that is invalid for its column type goes to ``output/quarantine`` as JSON. Set
    ``line_breaks`` if quoted values may span multiple lines; each file is then read by a single
    task instead of being split.
    """
    typed_tables, reject_dfs = {}, []
    options = {**FORMATS["csv"].read_options, "multiLine": line_breaks}
    for name, spec in TABLES.items():
        path = f"{source}/{name}.csv"
        if name in STORED_TABLES or HadoopPath(spark, path).exists():
            string_schema = ", ".join(f"{column} string" for column in spec.columns)
            raw_df = spark.read.load(path, "csv", string_schema, **options)
            typed_tables[name], rejected = conform_columns(raw_df, name)
            row_json = F.to_json(F.struct(*spec.columns)).alias("row")
            reject_dfs.append(
                rejected.select(
                    F.lit(name).alias("table_name"), "column_name", row_json
                )
            )
    folder = resolve_output_folder(spark, output)
    Table(spark, f"{folder}/{QUARANTINE}").replace(union_all(reject_dfs))
    written = write_tables(spark, folder, typed_tables)
    return union_all(_compute_table_stats(written[name], name) for name in typed_tables)


def _compute_table_stats(df: DataFrame, name: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(TABLES[name].key).alias("min_key"),
        F.max(TABLES[name].key).alias("max_key"),
        null_cells(df).alias("null_cells"),
    )
