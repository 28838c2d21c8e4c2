"""Decide which incoming batches to admit, and update the decisions as the intake changes.

Whether a batch is admitted depends on its own messages, the stored keys, and any other messages
that supply the same keys. A changed message can therefore only affect its own batch and batches
that supply its key. Previous decisions act as the index for finding those batches: their key
columns are joined to a broadcast of the changed keys, and only the matches are revalidated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.loading.keys import (
    IDENTITY_TABLES,
    TABLE_KEY_COLUMNS,
    find_referenced_stored_keys,
    assign_surrogate_keys,
    flag_key_conflicts,
)
from clinilake.operators.frames import union_all
from clinilake.operators.joins import broadcast_if_small, skew_join
from clinilake.plans.messages import as_parent_keys, inserts, message_foreign_keys
from clinilake.schema import FOREIGN_KEYS, STORED_TABLES
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Warehouse

_VALIDATED_FOREIGN_KEYS = tuple(fk for fk in FOREIGN_KEYS if fk.parent in STORED_TABLES)
_MESSAGE_COLUMNS = (
    "message_id",
    "batch_id",
    "target_table",
    "raw_line",
    "fits",
    "row_key",
)
_KEY_CLAIM_COLUMNS = ("row_key", "target_table")


class Changes(NamedTuple):
    """Insert messages with no decision yet, and decided messages no longer in the intake."""

    arrived: DataFrame
    withdrawn: DataFrame

    @classmethod
    def from_new_rows(
        cls, new_rows_df: DataFrame, decisions_df: DataFrame
    ) -> "Changes":
        """Compute the changes to an append-only intake from just its newly appended rows."""
        incoming_df = materialize(inserts(new_rows_df, STORED_TABLES))
        duplicates_df = _filter_by_keys(
            decisions_df, _select_distinct_keys(incoming_df, "message_id")
        )
        arrived_df = incoming_df.join(
            duplicates_df.select("message_id"), "message_id", "anti"
        )
        return cls(materialize(arrived_df), incoming_df.limit(0))

    @classmethod
    def from_whole_intake(cls, intake: DataFrame, decisions_df: DataFrame) -> "Changes":
        current_df = materialize(inserts(intake, STORED_TABLES))
        previous_df = _decisions_to_messages(decisions_df)
        return cls(
            materialize(current_df.subtract(previous_df)),
            materialize(previous_df.subtract(current_df)),
        )


class Revision(NamedTuple):
    """``decisions`` for the new messages, and for all messages of the ``overturned`` tables."""

    decisions: DataFrame
    overturned: list[str]


def compute_decisions(wh: Warehouse) -> DataFrame:
    """Return all insert messages with violation flags, ``admitted``, and a key per admitted row."""
    validated_df = _judge(materialize(inserts(wh["intake"], STORED_TABLES)), wh)
    return _assign_surrogate_keys(validated_df, validated_df, wh)


def revise_decisions(
    decisions_df: DataFrame, changes: Changes, wh: Warehouse
) -> Revision:
    """Return the writes needed for ``decisions_df`` to match a full recompute on the new intake.

    A table is listed in ``overturned`` if any of its previous decisions or generated keys is no
    longer valid.
    """
    changed_df = changes.arrived.unionByName(changes.withdrawn)
    conflicting_df = _filter_by_keys(
        _decisions_to_messages(decisions_df),
        _select_distinct_keys(changed_df, *_KEY_CLAIM_COLUMNS),
    )
    affected_batches_df = _select_distinct_keys(
        changed_df.unionByName(conflicting_df), "batch_id"
    )
    previous_df = materialize(
        _filter_by_keys(_clear_generated_keys(decisions_df), affected_batches_df)
    )
    unaffected_df = _filter_by_keys(
        _clear_generated_keys(decisions_df), affected_batches_df, "anti"
    )

    retained_df = previous_df.select(*_MESSAGE_COLUMNS).join(
        changes.withdrawn, "message_id", "anti"
    )
    messages_df = materialize(retained_df.unionByName(changes.arrived))
    key_claims_df = _filter_by_keys(
        unaffected_df, _select_distinct_keys(messages_df, *_KEY_CLAIM_COLUMNS)
    ).select(*TABLE_KEY_COLUMNS, "message_id")
    validated_df = _judge(messages_df, wh, key_claims_df)

    new_decisions_df = validated_df.join(changes.arrived, "message_id", "semi")
    rewrite_triggers = [
        previous_df.select(*validated_df.columns).subtract(validated_df),
        _find_renumbering_triggers(new_decisions_df, decisions_df),
    ]
    table_rows = union_all(rewrite_triggers).select("target_table").distinct().collect()
    tables_to_rewrite = sorted(row.target_table for row in table_rows)
    needs_rewrite = F.col("target_table").isin(tables_to_rewrite)
    rewritten_df = validated_df.unionByName(unaffected_df).filter(needs_rewrite)
    output_df = materialize(
        rewritten_df.unionByName(new_decisions_df.filter(~needs_rewrite))
    )
    used_keys_df = output_df.unionByName(decisions_df.filter(~needs_rewrite))
    return Revision(
        _assign_surrogate_keys(output_df, used_keys_df, wh), tables_to_rewrite
    )


def _select_distinct_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return broadcast_if_small(materialize(rows.select(*keys).dropna().distinct()))


def _filter_by_keys(
    decisions_df: DataFrame, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    return decisions_df.join(keys_df, keys_df.columns, how).select(
        *decisions_df.columns
    )


def _clear_generated_keys(decisions_df: DataFrame) -> DataFrame:
    return decisions_df.withColumn(
        "row_key", F.when(~F.col("numbered"), F.col("row_key"))
    )


def _decisions_to_messages(decisions_df: DataFrame) -> DataFrame:
    return _clear_generated_keys(decisions_df).select(*_MESSAGE_COLUMNS)


def _judge(
    messages_df: DataFrame, wh: Warehouse, *key_claim_dfs: DataFrame
) -> DataFrame:
    """Validate complete batches, adding violation flags, ``admitted`` and ``numbered`` per message.

    ``numbered`` marks admitted rows that need a surrogate key. ``key_claim_dfs`` hold messages from
    other batches that supply some of the same keys.
    """
    flagged_df = materialize(_flag_violations(messages_df, wh, *key_claim_dfs))
    invalid_df = flagged_df.filter("misfit OR key_fault OR orphan")
    rejected_batches_df = invalid_df.select(
        "batch_id", F.lit(False).alias("admitted")
    ).distinct()
    decisions_df = skew_join(
        flagged_df, rejected_batches_df, "batch_id", "left"
    ).fillna(True, "admitted")
    return materialize(
        decisions_df.withColumn("numbered", F.expr("admitted AND row_key IS NULL"))
    )


def _flag_violations(
    messages_df: DataFrame, wh: Warehouse, *key_claim_dfs: DataFrame
) -> DataFrame:
    """Flag schema (``misfit``), primary key (``key_fault``) and foreign key (``orphan``) errors."""
    stored_keys_df = find_referenced_stored_keys(messages_df, wh)
    conforming_df = messages_df.filter("fits")
    batch_keys_df = as_parent_keys(conforming_df.select("batch_id", *TABLE_KEY_COLUMNS))
    orphans_df = (
        message_foreign_keys(
            conforming_df, "message_id", "batch_id", links=_VALIDATED_FOREIGN_KEYS
        )
        .join(as_parent_keys(stored_keys_df), ["parent", "parent_key"], "anti")
        .transform(
            skew_join,
            batch_keys_df.distinct(),
            ["batch_id", "parent", "parent_key"],
            "anti",
        )
        .select("message_id", F.lit(True).alias("orphan"))
        .distinct()
    )
    is_key_missing = F.col("row_key").isNull() & ~F.col("target_table").isin(
        *IDENTITY_TABLES
    )
    return (
        flag_key_conflicts(messages_df, union_all([stored_keys_df, *key_claim_dfs]))
        .withColumn("misfit", ~F.col("fits"))
        .withColumn("key_fault", F.col("fits") & (F.col("key_taken") | is_key_missing))
        .join(orphans_df, "message_id", "left")
        .fillna(False, "orphan")
        .drop("key_taken")
    )


def _assign_surrogate_keys(
    validated_df: DataFrame, used_keys_df: DataFrame, wh: Warehouse
) -> DataFrame:
    keyed_df = assign_surrogate_keys(validated_df.filter("numbered"), used_keys_df, wh)
    return validated_df.filter(~F.col("numbered")).unionByName(keyed_df)


def _find_renumbering_triggers(
    new_decisions_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the new rows that force their table's surrogate keys to be reassigned.

    Surrogate keys are assigned in message order, starting above the highest key any message supplies.
    """
    generated_by_table = decisions_df.filter("numbered").groupBy("target_table")
    key_bounds_df = generated_by_table.agg(
        F.min("row_key").alias("first_key"), F.max("message_id").alias("last_id")
    )
    renumber_condition = "row_key >= first_key OR numbered AND message_id < last_id"
    return new_decisions_df.join(
        broadcast_if_small(materialize(key_bounds_df)), "target_table"
    ).filter(renumber_condition)
