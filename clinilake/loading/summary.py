"""Incrementally maintain a materialized monthly summary of bookings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import month_label, year_and_month
from clinilake.functions.measures import cumulative_window, sum_columns
from clinilake.functions.status import OUTCOME_COUNTS, outcome_counts
from clinilake.operators.frames import latest_per_key, union_all
from clinilake.plans.bookings import with_scheduled_date
from clinilake.plans.messages import (
    ALL_CHANGE_KINDS,
    CHANGE_ORDER,
    UPSERT_KINDS,
    keyed_changes,
)
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse

_SUMMARY_KEYS = ("facility_id", "year", "month")
_INITIAL_DELIVERY = ""


def _month_partition() -> Column:
    return month_label(F.make_date("year", "month", F.lit(1)))


def _summarize(bookings: DataFrame, wh: Warehouse, *extra_keys: str) -> DataFrame:
    dated = with_scheduled_date(bookings, wh)
    grouped = dated.groupBy("facility_id", *year_and_month("scheduled_on"), *extra_keys)
    return grouped.agg(*outcome_counts())


def _compute_delivery_deltas(wh: Warehouse) -> DataFrame:
    """Compute signed count deltas per summary key and ``delivery`` (the month of ``sent_at``)."""
    booking = F.struct("facility_id", "scheduled_date_id", "status")
    changes = keyed_changes(
        wh["intake"], "appointment", ALL_CHANGE_KINDS, "sent_at"
    ).select(
        "appointment_id",
        month_label(F.col("sent_at").cast("date")).alias("delivery"),
        *CHANGE_ORDER,
        F.when(F.col("change_kind").isin(*UPSERT_KINDS), booking).alias("booking"),
    )
    latest_per_delivery = materialize(
        latest_per_key(changes, ["appointment_id", "delivery"], CHANGE_ORDER)
    )
    affected = wh["appointment"].join(latest_per_delivery, "appointment_id", "semi")
    # A stored row has a null delivery and message, so it sorts first and any change supersedes it.
    versions = union_all(
        [
            latest_per_delivery,
            affected.select("appointment_id", booking.alias("booking")),
        ]
    )
    delivery_window = Window.partitionBy("appointment_id").orderBy("delivery")
    current_version = F.max(F.struct(*CHANGE_ORDER, "booking")).over(
        cumulative_window(delivery_window)
    )
    signed_versions = F.stack(
        F.lit(2), F.lit(1), F.col("after"), F.lit(-1), F.col("before")
    )
    deltas = (
        versions.withColumn("after", current_version["booking"])
        .withColumn("before", F.lag("after").over(delivery_window))
        .filter(F.col("delivery").isNotNull())
        .select("delivery", signed_versions.alias("sign", "booking"))
        .select("delivery", "sign", "booking.*")
    )
    return _summarize(deltas, wh, "delivery", "sign").select(
        "delivery",
        *_SUMMARY_KEYS,
        *[(F.col("sign") * F.col(name)).alias(name) for name in OUTCOME_COUNTS],
    )


def _months_to_rewrite(
    summary: Table, deltas: DataFrame, last_applied: str
) -> dict[str, list[str]]:
    """Map each delivery from ``last_applied`` onward to the months whose counts it changes.

    Deltas up to ``last_applied`` are netted against the written summary, so a fully applied
    delivery needs no rewrite, and one with late-arriving messages leaves only the difference.
    """
    negated_summary = summary.read().withColumns(
        {name: -F.col(name) for name in OUTCOME_COUNTS}
    )
    return dict(
        union_all([deltas, negated_summary])
        .groupBy(
            F.greatest("delivery", F.lit(last_applied)).alias("delivery"),
            *_SUMMARY_KEYS,
        )
        .agg(*sum_columns(*OUTCOME_COUNTS))
        .filter(F.greatest(*[F.abs(name) for name in OUTCOME_COUNTS]) > 0)
        .groupBy("delivery")
        .agg(F.collect_set(_month_partition()))
        .collect()
    )


def refresh_monthly_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh ``output/monthly_summary``, the bookings per facility and month, from the intake.

    The stored appointments are aggregated once. Changes are then applied one ``sent_at`` month at
    a time, and each step overwrites only the scheduled-month partitions whose counts change. Both
    a restart and a run with new intake resume after the last completed step.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    baseline_label = wh.fingerprint(["appointment", "calendar"])
    baseline = Table(spark, f"{folder}/stored_summary")
    baseline.replace(_summarize(wh["appointment"], wh), baseline_label)
    summary = Table(spark, f"{folder}/monthly_summary")
    summary.replace(baseline.read(), baseline_label, partition=_month_partition())

    deltas = materialize(_compute_delivery_deltas(wh)).unionByName(
        baseline.read().withColumn("delivery", F.lit(_INITIAL_DELIVERY))
    )
    last_applied = max(summary.labels[1:], default=_INITIAL_DELIVERY)
    for delivery, months in sorted(
        _months_to_rewrite(summary, deltas, last_applied).items()
    ):
        deltas_to_date = deltas.filter(F.col("delivery") <= delivery)
        totals = (
            deltas_to_date.groupBy(*_SUMMARY_KEYS)
            .agg(*sum_columns(*OUTCOME_COUNTS))
            .filter("appointments > 0")
        )
        summary.replace_partitions(totals, _month_partition(), months, delivery)
    return summary.read()
