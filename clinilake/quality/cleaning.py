"""Fix the data quality issues reported by the audits in a copy of the warehouse."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions import status
from clinilake.operators.frames import union_all
from clinilake.operators.hot_keys import is_top_key
from clinilake.operators.joins import (
    NUM_SALTS,
    broadcast_if_small,
    estimated_bytes,
    replicate_hot_rows,
    with_salt,
)
from clinilake.plans.dimensions import calendar_date
from clinilake.schema import DATE_COLUMNS, STORED_TABLES, TABLES
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, write_tables

CHANGE_LOG = "change_log"

# Duplicate groups are broadcast up to this compressed size; above it, a shuffle join is used.
BROADCAST_BYTES = 16 * 1024 * 1024

_CANONICAL_STATUSES = [
    value.title() for value in (status.ATTENDED, status.NO_SHOW, status.CANCELLED)
]

# Rows can only be identified as duplicates if all of these columns are non-null.
_DEDUP_REQUIRED_COLUMNS = {
    "appointment": ("patient_id", "scheduled_date_id"),
    "payment": ("prescription_id", "date_id", "amount"),
}


def _canonical_date_ids(wh: Warehouse) -> DataFrame:
    """Map each usable date id to its canonical id. Incomplete dates map to themselves."""
    date_parts = [F.col(name) for name in ("year_no", "month_no", "day_no")]
    is_incomplete = F.exists(F.array(*date_parts), lambda part: part.isNull())
    min_id = F.min("date_id").over(Window.partitionBy(*date_parts))
    usable_dates = wh["calendar"].filter(is_incomplete | calendar_date().isNotNull())
    canonical_id = F.when(is_incomplete, F.col("date_id")).otherwise(min_id)
    return broadcast_if_small(
        materialize(usable_dates.select("date_id", canonical_id.alias("use")))
    )


def _repair_rows(rows: DataFrame, table: str, date_mapping: DataFrame) -> DataFrame:
    """Normalize date ids and statuses, and add a ``changes`` array listing the modified values."""
    repairs = {}
    for name in DATE_COLUMNS[table]:
        rows = rows.join(date_mapping.toDF(name, f"_new_{name}"), name, "left")
        repairs[name] = F.col(f"_new_{name}")
    if "status" in rows.columns:
        normalized = F.upper(F.trim("status"))
        matches = (
            F.when(normalized == canonical.upper(), canonical)
            for canonical in _CANONICAL_STATUSES
        )
        repairs["status"] = F.coalesce(*matches, "status")

    def build_change_entry(name: str, new_value: Column) -> Column:
        fields = {
            "column_name": F.lit(name),
            "old_value": F.col(name),
            "new_value": new_value,
        }
        entry = F.struct(
            *[value.cast("string").alias(field) for field, value in fields.items()]
        )
        return F.when(~new_value.eqNullSafe(F.col(name)), entry)

    columns = (
        repairs.get(name, F.col(name)).alias(name) for name in TABLES[table].columns
    )
    changes = F.array_compact(
        F.array(*[build_change_entry(name, expr) for name, expr in repairs.items()])
    )
    return rows.select(*columns, changes.alias("changes"))


def _find_duplicates(rows: DataFrame, table: str) -> DataFrame:
    """Return the key of each duplicate to remove, with its group's lowest key as ``kept_key``."""
    key, *value_cols = TABLES[table].columns
    candidates = rows.dropna(subset=_DEDUP_REQUIRED_COLUMNS[table]).select(
        key,
        F.struct(*value_cols).alias("content"),
        F.xxhash64(*value_cols).alias("hash"),
    )
    aggs = F.min(key).alias("kept_key"), F.count("*").alias("copies")
    groups = materialize(
        candidates.groupBy("hash", "content").agg(*aggs).filter("copies > 1")
    )
    if estimated_bytes(groups) <= BROADCAST_BYTES:
        members = candidates.join(F.broadcast(groups), ["hash", "content"])
    else:
        is_hot = is_top_key(
            groups.filter(F.col("copies") > NUM_SALTS), "hash", "copies"
        )
        salted = with_salt(candidates, is_hot, key)
        replicated = replicate_hot_rows(groups, is_hot)
        members = salted.join(replicated, ["hash", "_salt", "content"])
    return materialize(
        members.filter(F.col(key) != F.col("kept_key")).select(key, "kept_key")
    )


def _build_change_log_entries(
    frames: dict[str, DataFrame], entries: Column
) -> Iterator[DataFrame]:
    for name, df in frames.items():
        row_key = F.col(TABLES[name].key).alias("row_key")
        yield df.select(F.lit(name).alias("table_name"), row_key, entries)


def clean_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the warehouse to ``output`` and return the change log.

    - Statuses that differ from a known status only in case or padding are normalized.
    - Duplicate calendar dates are mapped to their lowest id. Dates that are invalid or missing from
      the calendar become null, and incomplete dates are left unchanged.
    - Bookings and payments are then deduplicated on all non-key columns, keeping the lowest key.
      Bookings without a patient or scheduled date, and payments with any null, are never merged.

    The log, also written to ``output/change_log``, has one row per changed value in a retained row
    and one per removed duplicate, with the retained row's key as ``kept_key``. A rerun overwrites
    the copy and the log. The copy is itself a valid source, and cleaning is idempotent.
    """
    folder = resolve_output_folder(spark, output, apart_from=source)
    wh = Warehouse(spark, source).verify()
    date_mapping = _canonical_date_ids(wh)
    cleaned = {
        name: _repair_rows(wh[name], name, date_mapping) for name in DATE_COLUMNS
    }
    duplicates = run_concurrently(
        spark,
        _DEDUP_REQUIRED_COLUMNS,
        lambda name: _find_duplicates(cleaned[name], name),
    )
    for name, duplicate_keys in duplicates.items():
        cleaned[name] = cleaned[name].join(
            broadcast_if_small(duplicate_keys), TABLES[name].key, "anti"
        )

    change_log = union_all(
        [
            *_build_change_log_entries(cleaned, F.inline("changes")),
            *_build_change_log_entries(duplicates, F.col("kept_key")),
        ]
    )
    tables = {
        name: cleaned.get(name, wh[name]).drop("changes")
        for name in reversed(STORED_TABLES)
    }
    write_tables(spark, folder, {CHANGE_LOG: change_log, **tables})
    return Table(spark, f"{folder}/{CHANGE_LOG}").read()
