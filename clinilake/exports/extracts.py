"""Export a self-contained warehouse for each facility.

All extracts are built together. Each table is written once, partitioned by the extracts that need
its rows. Child tables are written first so their foreign keys determine which parent rows to keep.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.frames import empty_frame, literal_frame, union_all
from clinilake.plans.dimensions import join_parent
from clinilake.plans.prescriptions import filter_has_prescription_id
from clinilake.schema import (
    DATE_COLUMNS,
    FOREIGN_KEYS,
    STORED_TABLES,
    TABLES,
    link_depth,
)
from clinilake.sources.files import HadoopPath
from clinilake.sources.handover import publish_output
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse

EXTRACTS_DIR = "extracts"

# Extract folders are named <prefix><facility ID>; bookings with no known facility use the fallback.
_PREFIX, _UNASSIGNED = "facility_", "unassigned"


def _extract_name(facility_id_col: str) -> Column:
    return F.coalesce(
        F.concat(F.lit(_PREFIX), facility_id_col), F.lit(_UNASSIGNED)
    ).alias("extract")


def _get_foreign_key_columns(parent: str, child: str) -> list[str]:
    if parent == "calendar":
        return list(DATE_COLUMNS.get(child, ()))
    return [
        fk.column for fk in FOREIGN_KEYS if (fk.table, fk.parent) == (child, parent)
    ]


class _ExtractPartitioner:
    """Writes each table to ``folder/<table>/extract=<name>``."""

    def __init__(self, wh: Warehouse, folder: str):
        self._wh, self._folder = wh, folder
        self._written: dict[str, DataFrame] = {}
        facility_ids_df = wh.dimension("facility").select(
            F.col("facility_id").alias("known_id")
        )
        bookings_df = wh["appointment"].join(
            facility_ids_df, F.col("facility_id") == F.col("known_id"), "left"
        )
        self._bookings = bookings_df.withColumn("extract", _extract_name("known_id"))
        prescription_keys_df = filter_has_prescription_id(self._bookings).select(
            "prescription_id", "extract"
        )
        self._named = materialize(prescription_keys_df.distinct())

    def write_all(self) -> None:
        for _, table_names in groupby(
            sorted(STORED_TABLES, key=link_depth, reverse=True), link_depth
        ):
            self._written |= run_concurrently(
                self._wh.spark, list(table_names), self._write
            )

    def _rows(self, table_name: str) -> DataFrame:
        df = self._wh[table_name]
        primary_key = TABLES[table_name].key
        match table_name:
            case "appointment":
                return self._bookings
            case "facility":
                return df.withColumn("extract", _extract_name(primary_key))
            case "prescription" | "prescription_item" | "payment":
                return join_parent(df, self._wh, "prescription", self._named)
        foreign_key_dfs = (
            child_df.select(
                F.explode(F.array(*fk_columns)).alias(primary_key), "extract"
            )
            for child, child_df in self._written.items()
            if (fk_columns := _get_foreign_key_columns(table_name, child))
        )
        return df.join(union_all(foreign_key_dfs).distinct(), primary_key)

    def _write(self, table_name: str) -> DataFrame:
        df = self._rows(table_name).select(*TABLES[table_name].columns, "extract")
        path = self.path(table_name)
        # Rebalance so a small extract is written as one file and a large one is split across tasks.
        df.hint("rebalance", "extract").write.partitionBy("extract").parquet(path)
        return self._wh.spark.read.schema(df.schema).parquet(path)

    def path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}"


def _build_empty_parquet(spark: SparkSession, table_name: str, folder: str) -> bytes:
    """Write an empty Parquet file with the table's schema and return its bytes."""
    empty_frame(spark, TABLES[table_name].schema).write.parquet(folder)
    (file,) = (
        file for file in HadoopPath(spark, folder).files() if file.endswith(".parquet")
    )
    return HadoopPath(spark, f"{folder}/{file}").read()


def _write_extracts(wh: Warehouse, folder: str) -> None:
    """Partition the tables, then move each partition to ``folder/<extract>/<table>.parquet``."""
    spark, staging_dir = wh.spark, f"{folder}/_pieces"
    partitioner = _ExtractPartitioner(wh, staging_dir)
    partitioner.write_all()

    def list_partitions(table_name: str) -> set[str]:
        partition_dirs = HadoopPath(spark, partitioner.path(table_name)).subfolders()
        return {
            partition_dir.removeprefix("extract=") for partition_dir in partition_dirs
        }

    extracts = list_partitions("facility") | {_UNASSIGNED}
    for extract in extracts:
        HadoopPath(spark, f"{folder}/{extract}").create_folder()

    def move_partitions(table_name: str) -> None:
        empty_parquet = _build_empty_parquet(
            spark, table_name, f"{staging_dir}/empty/{table_name}"
        )
        partitions = list_partitions(table_name)
        for extract in extracts:
            target_path = f"{folder}/{extract}/{table_name}.parquet"
            if extract in partitions:
                HadoopPath(
                    spark, f"{partitioner.path(table_name)}/extract={extract}"
                ).move_to(target_path)
            else:
                HadoopPath(spark, f"{target_path}/empty.parquet").create(empty_parquet)

    run_concurrently(spark, STORED_TABLES, move_partitions)
    HadoopPath(spark, staging_dir).remove()


def open_extract(
    spark: SparkSession, output: str, facility_id: int | None
) -> Warehouse:
    """Open a facility's extract in ``output``, or the unassigned extract if the ID is None."""
    extract = _UNASSIGNED if facility_id is None else f"{_PREFIX}{facility_id}"
    return Warehouse(spark, f"{output}/{EXTRACTS_DIR}/{extract}").verify()


def facility_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export a standalone warehouse per facility, containing only the patients booked there.

    An extract contains the facility's row and bookings, the items and payments of the prescriptions
    those bookings reference, and every row reachable from them through foreign keys. Rows are
    copied unchanged. Bookings without a known facility go to a separate extract.

    Each folder in ``output/extracts`` holds eleven plain Parquet tables. It can be delivered on its
    own and used as the source for any report. A rerun overwrites all extracts. Returns the row
    count and key range per extract and table, read back from the written files.
    """
    wh = Warehouse(spark, source).verify()
    output = resolve_output_folder(spark, output)
    folder = publish_output(
        spark, output, EXTRACTS_DIR, lambda target_dir: _write_extracts(wh, target_dir)
    )
    extracts = HadoopPath(spark, folder).subfolders()

    def read_keys(table_name: str) -> DataFrame:
        paths = [f"{folder}/{extract}/{table_name}.parquet" for extract in extracts]
        extract = F.element_at(F.split("_metadata.file_path", "/"), -3)
        df = spark.read.schema(TABLES[table_name].schema).parquet(*paths)
        return df.select(F.lit(table_name), extract, TABLES[table_name].key)

    tables_df = literal_frame(
        spark, [(table_name,) for table_name in STORED_TABLES], "table_name"
    )
    extract_tables_df = tables_df.withColumn("extract", F.explode(F.lit(extracts)))
    key_dfs = (
        read_keys(table_name).toDF(*extract_tables_df.columns, "key")
        for table_name in STORED_TABLES
    )
    facility_id = F.replace(F.col("extract"), F.lit(_PREFIX)).try_cast("bigint")
    return (
        union_all([*key_dfs, extract_tables_df])
        .groupBy(facility_id.alias("facility_id"), "table_name")
        .agg(
            F.count("key").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
