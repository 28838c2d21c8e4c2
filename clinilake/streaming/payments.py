"""Streaming jobs that reconcile incoming reimbursements with prescriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.measures import zero_if_null
from clinilake.operators.frames import union_all
from clinilake.operators.joins import streaming_salted_join
from clinilake.plans.dimensions import with_date
from clinilake.plans.prescriptions import (
    filter_has_prescription_id,
    aggregate_per_prescription,
)
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.warehouse import Warehouse
from clinilake.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_sink,
    run_streaming_upsert,
    read_stream,
    run_streams,
)

_MATCH_LOG_SCHEMA = (
    "prescription_id bigint, prescribed_on date, payment_id bigint, amount int, delay_days int, "
    "entry string"
)


def stream_prescription_balance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each prescription's cost, reimbursements and balance into ``output/balances``.

    A late item or a reversal can reopen a settled prescription, so no balance is ever final.
    """
    entries = union_all(
        read_stream(spark, source, table, pace)
        for table in ("prescription_item", "payment")
    )
    balance = F.col("cost") - F.col("paid")
    status = (
        F.when(balance > 0, "open").when(balance < 0, "overpaid").otherwise("settled")
    )
    balances = aggregate_per_prescription(
        entries,
        items=F.count("item_id"),
        payments=F.count("payment_id"),
        cost=zero_if_null(F.sum("price")),
        paid=zero_if_null(F.sum("amount")),
    ).withColumns({"balance": balance, "standing": status})
    folder = f"{resolve_output_folder(spark, output)}/balances"
    return run_streaming_upsert(balances, ["prescription_id"], folder, pace)


def read_payment_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the current matches and unmatched prescriptions; the stream may still be running."""
    log = spark.read.schema(_MATCH_LOG_SCHEMA).parquet(f"{output}/payment_matches")
    matches, prescriptions = (
        log.filter(F.col("entry") == entry) for entry in ("match", "prescription")
    )
    unmatched = prescriptions.join(
        matches.select("prescription_id").distinct(), "prescription_id", "anti"
    )
    return matches.unionByName(unmatched).drop("entry")


def stream_payment_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_days: int = 90,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match payments to prescriptions dated up to ``within_days`` before them.

    Each match is appended once to ``output/payment_matches/entry=match``, by the micro-batch that
    contains the later of its two rows. The result also has a row for every unmatched prescription.
    Either row may arrive any time after the other, so join state is retained indefinitely.

    The join is salted, so the payments of any prescription that becomes a hot key are spread
    across many tasks.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)

    def read_with_date(table: str, date_column: str) -> DataFrame:
        df = filter_has_prescription_id(read_stream(spark, source, table, pace))
        return with_date(df, wh, "date_id", date_column)

    prescriptions = read_with_date("prescription", "prescribed_on")
    payments = read_with_date("payment", "paid_on")
    matches = (
        streaming_salted_join(payments, prescriptions, "prescription_id", "payment_id")
        .withColumn("delay_days", F.datediff("paid_on", "prescribed_on"))
        .filter(F.col("delay_days").between(0, within_days))
        .select(
            "prescription_id", "prescribed_on", "payment_id", "amount", "delay_days"
        )
    )
    entries = {"match": matches, "prescription": prescriptions}
    log = union_all(
        df.withColumn("entry", F.lit(entry)) for entry, df in entries.items()
    )
    run_streams(
        spark, pace, append_sink(log, f"{folder}/payment_matches").partitionBy("entry")
    )
    return read_payment_matches(spark, folder)
