"""Denormalized bookings data mart for analysts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import month_label
from clinilake.functions.status import outcome
from clinilake.operators.frames import union_all
from clinilake.plans.bookings import with_requested_date, with_scheduled_date
from clinilake.plans.dimensions import (
    join_parent,
    with_coverage,
    with_name,
    with_doctor_specialty,
)
from clinilake.plans.prescriptions import (
    filter_has_prescription_id,
    aggregate_per_prescription,
)
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse


def build_wide_bookings(wh: Warehouse) -> DataFrame:
    """Return exactly one row per appointment, with dimension names, dates, wait time and amounts.

    Most bookings have no prescription and bypass the prescription join. The long name columns are
    added last, after the joins that shuffle.
    """
    bookings = with_requested_date(
        with_scheduled_date(wh["appointment"], wh, "left"), wh, "left"
    )
    prescription_totals = aggregate_per_prescription(
        union_all([wh["prescription_item"], wh["payment"]]),
        prescription_cost=F.sum("price"),
        reimbursed=F.sum("amount"),
    )
    prescribed = join_parent(
        filter_has_prescription_id(bookings),
        wh,
        "prescription",
        prescription_totals,
        "left",
    )
    wide_df = union_all(
        [prescribed, bookings.filter(F.col("prescription_id").isNull())]
    )
    wide_df = with_doctor_specialty(
        wide_df, wh, "doctor_id", "specialty_id", how="left"
    )
    wide_df = with_coverage(wide_df, wh, "left")
    for table in ("specialty", "facility", "cancellation_reason"):
        wide_df = with_name(wide_df, wh, table, "left")
    return wide_df.select(
        "appointment_id",
        "patient_id",
        "prescription_id",
        "doctor_id",
        "specialty_name",
        "facility_name",
        "reason_name",
        "has_coverage",
        "scheduled_on",
        F.datediff("scheduled_on", "requested_on").alias("wait_days"),
        outcome().alias("outcome"),
        "prescription_cost",
        "reimbursed",
    )


def _scheduled_month_label() -> Column:
    return month_label(F.col("scheduled_on"))


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to write few files per partition while still splitting skewed months."""
    return (
        df.withColumn("month", _scheduled_month_label())
        .hint("rebalance", "month")
        .drop("month")
    )


def _refresh_months(mart: Table, wh: Warehouse, months: Sequence[str]) -> Table:
    """Refresh bookings currently or previously in ``months``, including those that changed partition."""
    dated_bookings = with_scheduled_date(wh["appointment"], wh, "left")
    booking_months = union_all(
        df.select("appointment_id", _scheduled_month_label().alias("month"))
        for df in (mart.read(), dated_bookings)
    )
    refresh_ids = materialize(
        booking_months.filter(F.col("month").isin(*months)).drop("month").distinct()
    )
    affected_months_df = (
        booking_months.join(refresh_ids, "appointment_id", "semi")
        .select("month")
        .distinct()
    )
    affected_months = [row.month for row in affected_months_df.collect()]
    unchanged = mart.read(affected_months).join(refresh_ids, "appointment_id", "anti")
    refreshed = build_wide_bookings(wh).join(refresh_ids, "appointment_id", "semi")
    return mart.replace_partitions(
        _rebalance_by_month(unchanged.unionByName(refreshed)),
        _scheduled_month_label(),
        affected_months,
    )


def appointment_mart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write the wide bookings table to ``output/appointment_mart``, partitioned by month.

    Partitions are named for the scheduled month, such as ``2024-03``, or ``undated``. If ``months``
    is given and the mart exists, only those months' bookings are refreshed, which also rewrites
    any partition such a booking has moved from or to. Bookings that share a prescription each show
    its full totals, so the monetary columns must not be summed across bookings.
    """
    wh = Warehouse(spark, source)
    mart = Table(spark, f"{resolve_output_folder(spark, output)}/appointment_mart")
    if months and mart.exists:
        return _refresh_months(mart, wh, months).read()
    return mart.replace(
        _rebalance_by_month(build_wide_bookings(wh)), partition=_scheduled_month_label()
    ).read()
