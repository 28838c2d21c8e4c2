"""Append delivered batches atomically."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.loading.admission import Changes, compute_decisions, revise_decisions
from clinilake.loading.conform import QUARANTINE
from clinilake.loading.load import extract_table_rows
from clinilake.schema import INTAKE, STORED_TABLES
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, publish_release

# Fully rewrite the warehouse copy after this many runs to limit the number of data folders.
_MAX_APPENDS = 100

# The partition of a copied table that holds all rows not present in the source.
_APPENDED = "appended"


class _Entry(NamedTuple):
    """A ledger version label: input fingerprints, version, and the tables it replaces rows in."""

    stored: str
    intake: str
    version: int
    overturned: tuple[str, ...] = ()

    @classmethod
    def last_of(cls, ledger: Table) -> "_Entry":
        stored, intake, version, *overturned = ledger.labels[-1].split("+")
        return cls(stored, intake, int(version), tuple(overturned))

    def __str__(self) -> str:
        return "+".join([self.stored, self.intake, str(self.version), *self.overturned])


def _apply_last_ledger_entry(ledger: Table, wh: Warehouse, folder: str) -> None:
    """Apply the last ledger entry to the warehouse copy and quarantine, skipping finished steps."""
    entry = _Entry.last_of(ledger)

    def append_to_table(name: str) -> Table:
        if name == QUARANTINE:
            df = (
                ledger.read_last_write()
                .filter(~F.col("admitted"))
                .drop("fits", "numbered")
            )
            initial_df = df.limit(0)
            partition = F.col("target_table")
            replacing = entry.overturned
        else:
            df = extract_table_rows(
                ledger.read_last_write([name]).filter("admitted"), name
            )
            initial_df, partition = wh[name], F.lit(_APPENDED)
            replacing = [_APPENDED] if name in entry.overturned else []
        table = Table(wh.spark, f"{folder}/{name}")
        if len(ledger.labels) == 1:
            table.replace(initial_df, f"{entry}+start")
        return table.append(df, str(entry), partition=partition, replacing=replacing)

    tables = run_concurrently(
        wh.spark, [QUARANTINE, *reversed(STORED_TABLES)], append_to_table
    )
    publish_release(wh.spark, folder, {name: tables[name] for name in STORED_TABLES})


def _intake_file_metadata(wh: Warehouse) -> DataFrame:
    first_rows = wh[INTAKE.name].select("_metadata.*").filter(F.col("row_index") == 0)
    return first_rows.select("file_path", "file_size", "file_modification_time")


def _detect_file_changes(
    ledger: Table, processed_files: Table, wh: Warehouse
) -> Changes:
    """Detect intake changes, reading only new files if all processed files are unchanged."""
    files = _intake_file_metadata(wh)
    intake = wh[INTAKE.name]
    if (
        ledger.labels[-1] in processed_files.labels
        and processed_files.read().subtract(files).isEmpty()
    ):
        new_paths = [
            row.file_path for row in files.subtract(processed_files.read()).collect()
        ]
        new_rows = intake.filter(F.col("_metadata.file_path").isin(new_paths))
        return Changes.from_new_rows(new_rows, ledger.read())
    return Changes.from_whole_intake(intake, ledger.read())


def validated_append(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append each batch of inserts to a copy of the warehouse if all of its rows are valid.

    A whole batch is rejected and written to ``output/quarantine`` if a line fails schema
    validation, a key is missing or duplicated, or a foreign key matches neither a stored row nor a
    row in the same batch. Foreign keys to doctors and localities are not checked. Returns the
    error counts for every batch.

    Decisions are written to ``output/ledger`` before any table changes, and a restart completes
    the last entry. A run's batches become visible in all tables of ``output`` atomically.

    An incremental run gives the same result as a full run, but reads only new intake files and
    validates only the batches they can affect. It appends the new rows; if they change an earlier
    decision or assigned key, it also rewrites the rows previously appended to that table. Only a
    change in the source's stored tables invalidates the earlier results.
    """
    folder = resolve_output_folder(spark, output, apart_from=source)
    wh = Warehouse(spark, source).verify([*STORED_TABLES, INTAKE.name])
    ledger, processed_files = (
        Table(spark, f"{folder}/{name}") for name in ("ledger", "judged_files")
    )
    entry = _Entry(wh.fingerprint(), wh.fingerprint([INTAKE.name]), ledger.version + 1)
    last_entry = _Entry.last_of(ledger) if ledger.exists else _Entry("", "", 0)
    can_resume = (
        last_entry.stored == entry.stored and "numbered" in ledger.read().columns
    )
    if can_resume:
        _apply_last_ledger_entry(ledger, wh, folder)
    if not can_resume or last_entry.intake != entry.intake:
        partition_col = F.col("target_table")
        if can_resume and len(ledger.labels) < _MAX_APPENDS:
            decisions, revised_tables = revise_decisions(
                ledger.read(), _detect_file_changes(ledger, processed_files, wh), wh
            )
            label = str(entry._replace(overturned=revised_tables))
            ledger.append(
                decisions, label, partition=partition_col, replacing=revised_tables
            )
        else:
            ledger.replace(compute_decisions(wh), str(entry), partition=partition_col)
        _apply_last_ledger_entry(ledger, wh, folder)
    if wh.has_files:
        processed_files.replace(_intake_file_metadata(wh), ledger.labels[-1])
    return (
        ledger.read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("misfit").alias("misfits"),
            F.count_if("key_fault").alias("key_faults"),
            F.count_if("orphan").alias("orphans"),
            F.bool_and("admitted").alias("admitted"),
        )
    )
