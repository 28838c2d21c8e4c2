"""Views of the intake table. Rows that share a ``message_id`` are duplicates of one message."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.functions import lines
from clinilake.operators.frames import latest_per_key, union_all
from clinilake.schema import FOREIGN_KEYS, TABLES, ForeignKey, TableSpec
from clinilake.sources.warehouse import Warehouse

UPSERT_KINDS = ("insert", "update")
ALL_CHANGE_KINDS = (*UPSERT_KINDS, "delete")

# Last write wins: order a row's changes by effective time, breaking ties by send order.
CHANGE_ORDER = ("changed_at", "message_id")


def parse_messages(intake: DataFrame, table: str, *metadata_cols: str) -> DataFrame:
    """Parse the schema-valid lines for ``table`` into typed columns, preceded by ``metadata_cols``."""
    spec = TABLES[table]
    valid_messages = intake.filter((F.col("target_table") == table) & lines.fits(spec))
    return valid_messages.select(*metadata_cols, *lines.typed_columns(spec))


def malformed_messages(intake: DataFrame, *metadata_cols: str) -> DataFrame:
    """Return distinct messages that fail schema validation, with ``reason`` and ``column_name``."""
    invalid_messages = intake.filter(~lines.matches_target_schema())
    messages = invalid_messages.select(
        "message_id", "target_table", "raw_line", *metadata_cols
    ).distinct()
    bad_column = F.when(
        F.col("reason") == "bad_value", lines.by_target_table(lines.first_bad_column)
    )
    return messages.withColumn("reason", lines.schema_mismatch_reason()).select(
        "message_id",
        "target_table",
        "reason",
        bad_column.alias("column_name"),
        "raw_line",
        *metadata_cols,
    )


def keyed_changes(
    intake: DataFrame, table: str, change_kinds: Sequence[str], *metadata_cols: str
) -> DataFrame:
    """Return parsed changes of the given kinds that have a non-null primary key."""
    changes = intake.filter(F.col("change_kind").isin(*change_kinds))
    parsed = parse_messages(
        changes, table, *CHANGE_ORDER, "change_kind", *metadata_cols
    )
    return parsed.filter(F.col(TABLES[table].key).isNotNull())


def latest_changes(
    intake: DataFrame, table: str, change_kinds: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, regardless of message arrival order."""
    return latest_per_key(
        keyed_changes(intake, table, change_kinds), [TABLES[table].key], CHANGE_ORDER
    )


def _is_insert(tables: Collection[str]) -> Column:
    return (F.col("change_kind") == "insert") & F.col("target_table").isin(*tables)


def inserts(intake: DataFrame, tables: Collection[str] = TABLES) -> DataFrame:
    """Return distinct inserts for ``tables``, with the ``fits`` schema flag and supplied ``row_key``."""
    return (
        intake.filter(_is_insert(tables))
        .select("message_id", "batch_id", "target_table", "raw_line")
        .distinct()
        .withColumn("fits", lines.matches_target_schema())
        .withColumn("row_key", F.when(F.col("fits"), lines.supplied_key()))
    )


def insert_keys(intake: DataFrame, tables: Collection[str] = TABLES) -> DataFrame:
    """Return the supplied ``row_key`` of each schema-valid insert without shuffling the raw lines."""
    valid_inserts = intake.filter(
        _is_insert(tables) & lines.by_target_table(lines.fits, tables)
    )
    row_key = lines.supplied_key().alias("row_key")
    return valid_inserts.select("message_id", "target_table", row_key).distinct()


def _foreign_key_array(
    table: str, links: Sequence[ForeignKey], get_value: Callable[[str], Column]
) -> Column:
    """Build an array with one struct per foreign key of ``table``."""
    return F.array(
        *[
            F.struct(
                F.lit(FOREIGN_KEYS.index(fk)).alias("link_no"),
                F.lit(fk.parent).alias("parent"),
                get_value(fk.column).alias("parent_key"),
            )
            for fk in links
            if fk.table == table
        ]
    )


def message_foreign_keys(
    messages: DataFrame,
    *passthrough_cols: str,
    links: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return ``link_no``, ``parent`` and ``parent_key`` per non-null foreign key of valid messages."""

    def extract_foreign_keys(spec: TableSpec) -> Column:
        return _foreign_key_array(
            spec.name, links, partial(lines.typed_field, spec, F.col("_fields"))
        )

    child_tables = dict.fromkeys(fk.table for fk in links)
    with_fields = messages.withColumn("_fields", lines.split_fields())
    return with_fields.select(
        *passthrough_cols,
        F.inline(lines.by_target_table(extract_foreign_keys, child_tables)),
    ).dropna()


def stored_foreign_keys(
    df: DataFrame, table: str, links: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Like ``message_foreign_keys``, but for the typed rows of one table."""
    return df.select(F.inline(_foreign_key_array(table, links, F.col))).dropna()


def stored_keys(wh: Warehouse, tables: Iterable[str] = TABLES) -> DataFrame:
    """Return ``target_table`` and ``row_key`` for every stored row of ``tables``."""
    return union_all(
        wh[table].select(
            F.lit(table).alias("target_table"),
            F.col(TABLES[table].key).alias("row_key"),
        )
        for table in tables
    )


def as_parent_keys(keys: DataFrame) -> DataFrame:
    """Rename the key columns so that they join to the output of ``message_foreign_keys``."""
    return keys.withColumnsRenamed({"target_table": "parent", "row_key": "parent_key"})
