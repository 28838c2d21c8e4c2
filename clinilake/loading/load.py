"""Load inserts with row-level validation of types, primary keys and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import lines
from clinilake.loading.conform import QUARANTINE
from clinilake.loading.keys import (
    IDENTITY_TABLES,
    TABLE_KEY_COLUMNS,
    find_referenced_stored_keys,
    assign_surrogate_keys,
    flag_key_conflicts,
)
from clinilake.operators.frames import literal_frame, union_all
from clinilake.plans.messages import (
    as_parent_keys,
    inserts,
    message_foreign_keys,
    stored_keys,
)
from clinilake.schema import INTAKE, STORED_TABLES, TABLES, link_depth
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, write_tables

LOADED = "loaded"
REJECTION_REASONS = ("misfits", "null_keys", "repeated_keys", "orphans")


def extract_table_rows(messages: DataFrame, table: str) -> DataFrame:
    """Parse schema-valid messages for ``table`` into typed rows, keyed by their ``row_key``."""
    spec = TABLES[table]
    _, *non_key_cols = lines.typed_columns(spec)
    table_messages = messages.filter(F.col("target_table") == table)
    return table_messages.select(F.col("row_key").alias(spec.key), *non_key_cols)


def _find_orphans(candidates: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the ``message_id`` of candidates referencing a row that is neither stored nor loaded.

    Tables are checked in dependency order, so rejecting a parent also rejects its descendants.
    """
    valid_keys, orphan_dfs = existing_keys, []
    for depth in sorted({link_depth(name) for name in TABLES}):
        table_names = [name for name in TABLES if link_depth(name) == depth]
        level_df = candidates.filter(F.col("target_table").isin(table_names))
        if depth:
            foreign_keys = message_foreign_keys(level_df, "message_id")
            unmatched = foreign_keys.join(
                as_parent_keys(valid_keys), ["parent", "parent_key"], "anti"
            )
            orphan_dfs.append(unmatched.select("message_id").distinct())
            level_df = level_df.join(orphan_dfs[-1], "message_id", "anti")
        valid_keys = valid_keys.unionByName(level_df.select(*TABLE_KEY_COLUMNS))
    return union_all(orphan_dfs)


def classify_inserts(wh: Warehouse) -> DataFrame:
    """Return every insert message with its ``verdict`` and, if loaded, its final ``row_key``."""
    messages = materialize(inserts(wh["intake"]))
    existing_keys = find_referenced_stored_keys(messages, wh)
    is_keyless = F.col("row_key").isNull()
    rejection_reason = (
        F.when(~F.col("fits"), "misfits")
        .when(is_keyless & ~F.col("target_table").isin(*IDENTITY_TABLES), "null_keys")
        .when(F.col("key_taken"), "repeated_keys")
    )
    checked = materialize(
        flag_key_conflicts(messages, existing_keys).withColumn(
            "verdict", rejection_reason
        )
    )
    orphans = materialize(
        _find_orphans(checked.filter(F.col("verdict").isNull()), existing_keys)
    )
    classified = (
        checked.join(
            orphans.withColumn("link_verdict", F.lit("orphans")), "message_id", "left"
        )
        .withColumn("verdict", F.coalesce("verdict", "link_verdict", F.lit(LOADED)))
        .withColumn("numbered", (F.col("verdict") == LOADED) & is_keyless)
        .drop("fits", "key_taken", "link_verdict")
    )
    with_new_keys = assign_surrogate_keys(classified.filter("numbered"), messages, wh)
    return classified.filter(~F.col("numbered")).unionByName(with_new_keys)


def load_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all thirteen tables to ``output`` with the valid inserts added, and return row counts.

    An insert is rejected and written to ``output/quarantine`` for the first of these reasons: its
    line fails schema validation; it lacks a patient or doctor key; its key is already stored or
    appears in an earlier message; one of its foreign keys has no stored or loaded parent. Loaded
    rows without a key get a surrogate key.

    The validation results are written first. A restart reuses them and writes only the missing
    tables, and readers of ``output`` see the new tables only once all thirteen are written.
    """
    folder = resolve_output_folder(spark, output, apart_from=source)
    wh = Warehouse(spark, source).verify([*STORED_TABLES, INTAKE.name])
    label = wh.fingerprint([*TABLES, INTAKE.name])
    verdicts = Table(spark, f"{folder}/verdicts")
    if label not in verdicts.labels:
        verdicts.replace(classify_inserts(wh), label, partition=F.col("target_table"))

    is_loaded = F.col("verdict") == LOADED
    rejected = verdicts.read().filter(~is_loaded).drop("numbered")
    Table(spark, f"{folder}/{QUARANTINE}").replace(rejected, label)
    tables = {
        name: wh[name].unionByName(
            extract_table_rows(verdicts.read([name]).filter(is_loaded), name)
        )
        for name in reversed(TABLES)
    }
    return _load_counts(wh, verdicts.read(), write_tables(spark, folder, tables, label))


def _load_counts(before: Warehouse, verdicts: DataFrame, after: Warehouse) -> DataFrame:
    tagged_rows = union_all(
        df.select(F.col("target_table").alias("table_name"), kind.alias("kind"))
        for df, kind in (
            (stored_keys(before), F.lit("stored_rows")),
            (verdicts, F.col("verdict")),
            (verdicts.filter("numbered"), F.lit("numbered")),
            (stored_keys(after), F.lit("total_rows")),
        )
    )
    kinds = ("stored_rows", *REJECTION_REASONS, LOADED, "numbered", "total_rows")
    all_tables = literal_frame(before.spark, [(name,) for name in TABLES], "table_name")
    return (
        union_all([tagged_rows, all_tables])
        .groupBy("table_name")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    )
