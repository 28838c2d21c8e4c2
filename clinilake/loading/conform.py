"""Conform raw input to the declared schemas and quarantine invalid records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import is_valid_time
from clinilake.plans.messages import malformed_messages, parse_messages
from clinilake.schema import SPARK_TYPES, TABLES
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import resolve_output_folder, new_staging_path
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse

QUARANTINE = "quarantine"


def target_partition_column() -> Column:
    """Return a message's partition: its table name or ``unknown``, to keep free text out of paths."""
    return F.when(F.col("target_table").isin(*TABLES), F.col("target_table")).otherwise(
        "unknown"
    )


def write_typed_tables(
    messages: Table, folder: str, write: Callable[[Table, DataFrame], Table]
) -> dict[str, Table]:
    """Route the last write of ``messages`` to the typed target tables or the quarantine.

    ``messages`` is partitioned by ``target_partition_column``, so each table reads only its lines.
    """
    envelope_cols = ("change_kind", "changed_at", "sent_at")

    def write_table(name: str) -> Table:
        if name == QUARANTINE:
            df = malformed_messages(messages.read_last_write(), *envelope_cols)
        else:
            df = parse_messages(
                messages.read_last_write([name]), name, "message_id", *envelope_cols
            )
        return write(Table(messages.spark, f"{folder}/{name}"), df)

    return run_concurrently(
        messages.spark, [QUARANTINE, *reversed(TABLES)], write_table
    )


def conform_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "appointment",
) -> DataFrame:
    """Parse every intake line and return the typed messages for ``table``.

    Each message is written exactly once, to ``output/<target table>`` or ``output/quarantine``.
    Primary and foreign keys are not checked here.
    """
    deduplicated = Warehouse(spark, source)["intake"].distinct()
    staged = Table(spark, new_staging_path(spark)).replace(
        deduplicated, partition=target_partition_column()
    )
    written = write_typed_tables(
        staged, resolve_output_folder(spark, output), Table.replace
    )
    return written[table].read().drop("changed_at", "sent_at")


def conform_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each line that fails schema validation to ``output/quarantine`` with a reason.

    ``reason`` is ``unknown_table``, ``null_line``, ``field_count`` or ``bad_value``; for
    ``bad_value``, ``column_name`` is the leftmost invalid column.
    """
    rejects = malformed_messages(Warehouse(spark, source)["intake"])
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/{QUARANTINE}")
        .replace(rejects)
        .read()
    )


def conform_columns(
    df: DataFrame, table: str, renames: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rename and cast an external DataFrame's columns to match a declared table schema.

    Returns the typed rows and the rejected rows. A row is rejected if casting would lose one of
    its values; it keeps its original values, and ``column_name`` is the leftmost invalid column.
    """
    columns = TABLES[table].columns
    renamed = df.withColumnsRenamed(dict(renames or {}))

    def cast_column(name: str) -> Column:
        # Cast via string so that 1.5 is rejected as an integer; a numeric cast would truncate it.
        value = F.col(name).cast("string").try_cast(SPARK_TYPES[columns[name]])
        return F.when(is_valid_time(name), value) if columns[name] == "time" else value

    first_invalid_col = F.coalesce(
        *[
            F.when(F.col(name).isNotNull() & cast_column(name).isNull(), name)
            for name in columns
        ]
    )
    return (
        renamed.filter(first_invalid_col.isNull()).select(
            [cast_column(name).alias(name) for name in columns]
        ),
        renamed.filter(first_invalid_col.isNotNull()).withColumn(
            "column_name", first_invalid_col
        ),
    )
