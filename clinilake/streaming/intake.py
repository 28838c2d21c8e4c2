"""Streaming jobs that process each message in the intake table exactly once.

A message may be redelivered at any time, so the state store retains every message id indefinitely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions import lines
from clinilake.functions.dates import hour_start
from clinilake.loading.conform import QUARANTINE
from clinilake.operators.frames import empty_frame
from clinilake.plans.messages import ALL_CHANGE_KINDS, CHANGE_ORDER, keyed_changes
from clinilake.schema import INTAKE, TABLES
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_sink,
    run_streaming_upsert,
    read_stream,
    run_streams,
    upsert_sink,
)

_ENVELOPE_COLUMNS = (
    "message_id",
    "target_table",
    "change_kind",
    "changed_at",
    "sent_at",
)
_QUARANTINE_COLUMNS = ("reason", "column_name", "raw_line")
_DEDUP_SALTS = 256


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, with a salted first pass so hot ids do not skew one task."""
    salt = F.spark_partition_id() % _DEDUP_SALTS
    pre_deduped = messages.withColumn("_lane", salt).dropDuplicates(
        ["message_id", "_lane"]
    )
    return pre_deduped.drop("_lane").dropDuplicates(["message_id"])


def _route_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and set ``landed`` to its target table or the quarantine.

    The result has the columns of all tables; those outside a message's own table are null.
    """
    is_valid = F.col("_fits")
    fields = F.col("_fields")

    def parse_column(column: str) -> Column:
        tables = [name for name, spec in TABLES.items() if column in spec.columns]
        return lines.by_target_table(
            lambda spec: lines.typed_field(spec, fields, column), tables
        )

    columns = dict.fromkeys(
        column for spec in TABLES.values() for column in spec.columns
    )
    bad_column = lines.by_target_table(lines.first_bad_column)
    return (
        messages.withColumn("_fits", lines.matches_target_schema())
        .withColumn("_fields", F.when(is_valid, lines.split_fields()))
        .withColumn("reason", F.when(~is_valid, lines.schema_mismatch_reason()))
        .select(
            *_ENVELOPE_COLUMNS,
            *[parse_column(column).alias(column) for column in columns],
            "reason",
            F.when(F.col("reason") == "bad_value", bad_column).alias("column_name"),
            F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
            F.when(is_valid, F.col("target_table"))
            .otherwise(QUARANTINE)
            .alias("landed"),
        )
    )


def read_ingested(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame:
    """Read the output of ``stream_intake_ingest``: all rows, one table, or the quarantine."""
    schema = _route_messages(empty_frame(spark, INTAKE.schema)).schema
    ingested = spark.read.schema(schema).parquet(f"{output}/landing")
    if table is None:
        return ingested
    columns = _QUARANTINE_COLUMNS if table == QUARANTINE else TABLES[table].columns
    return ingested.filter(F.col("landed") == table).select(
        *_ENVELOPE_COLUMNS, *columns
    )


def stream_intake_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming lines as typed rows to ``output/landing``, partitioned by table.

    Lines that fail schema validation go to the ``quarantine`` partition. Change kinds, keys and
    foreign keys are not validated. Returns accepted and rejected counts per target table.
    """
    folder = resolve_output_folder(spark, output)
    routed = _route_messages(
        _deduplicate_messages(read_stream(spark, source, "intake", pace))
    )
    run_streams(
        spark, pace, append_sink(routed, f"{folder}/landing").partitionBy("landed")
    )
    is_rejected = F.col("landed") == QUARANTINE
    return (
        read_ingested(spark, folder)
        .groupBy("target_table")
        .agg(
            F.count_if(~is_rejected).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def stream_appointment_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest state of every changed appointment into ``output/appointment_state``.

    A deleted appointment is kept as a tombstone, flagged ``deleted``, so that a late-arriving
    older change cannot restore it. ``changes`` counts the appointment's messages.
    """
    keyed = keyed_changes(
        read_stream(spark, source, "intake", pace), "appointment", ALL_CHANGE_KINDS
    )
    state_columns = ["status", "scheduled_date_id", "deleted"]
    changes = keyed.withColumn("deleted", F.col("change_kind") == "delete").select(
        "appointment_id", *CHANGE_ORDER, *state_columns
    )
    version = F.struct(*CHANGE_ORDER, *state_columns)
    latest_columns = [
        f"latest.{name}" for name in ("message_id", "changed_at", *state_columns)
    ]
    state = (
        _deduplicate_messages(changes)
        .groupBy("appointment_id")
        .agg(F.max(version).alias("latest"), F.count("*").alias("changes"))
        .select("appointment_id", *latest_columns, "changes")
    )
    folder = f"{resolve_output_folder(spark, output)}/appointment_state"
    return run_streaming_upsert(state, ["appointment_id"], folder, pace)


def stream_intake_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    late_after_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count on-time and late changes per facility and event-time hour.

    A message is late if it was sent more than ``late_after_hours`` after its change, so lateness
    never depends on arrival time. The counts are upserted into ``output/hourly_changes``, and the
    late messages are also appended to ``output/late_messages`` as Parquet.
    """
    folder = resolve_output_folder(spark, output)
    keys = ["facility_id", "hour_start"]
    events = read_stream(spark, source, "intake", pace).filter(
        F.col("changed_at").isNotNull()
    )
    max_delay = F.make_dt_interval(hours=F.lit(late_after_hours))
    is_late = F.col("sent_at") - F.col("changed_at") > max_delay
    hourly = (
        _deduplicate_messages(
            events.select("message_id", "facility_id", "sent_at", "changed_at")
        )
        .withColumn("hour_start", hour_start("changed_at"))
        .groupBy(*keys)
        .agg(F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late"))
    )
    run_streams(
        spark,
        pace,
        upsert_sink(hourly, keys, f"{folder}/hourly_changes"),
        append_sink(
            _deduplicate_messages(events.filter(is_late)), f"{folder}/late_messages"
        ),
    )
    return Table(spark, f"{folder}/hourly_changes").read()
