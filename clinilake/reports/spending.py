"""Standard reports on medication spend and reimbursement.

These reports count a prescription once for every booking or payment that references it. They
multiply per-prescription sums instead of joining row by row, which avoids join fan-out.
``spend_reconciliation`` shows how each total differs from the plain sum of all prices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import month_start_or_raise
from clinilake.functions.measures import (
    group_total,
    percent_of_total,
    percentage,
    year_to_date_window,
)
from clinilake.functions.ordering import asc_nulls_last, desc_with_tie_breaks
from clinilake.operators.joins import is_auto_broadcast
from clinilake.plans.dimensions import (
    date_of,
    join_parent,
    filter_covered_patients,
    prefilter_covered_patients,
    with_calendar_row,
    with_name,
    with_year_and_month,
)
from clinilake.plans.prescriptions import (
    aggregate_per_prescription,
    prescribing_specialties,
    prescription_costs,
    repriced_prescriptions,
    left_join_payments,
)
from clinilake.sources.warehouse import Source, Warehouse


def _costed_prescriptions(wh: Warehouse) -> DataFrame:
    """Return the stored prescriptions that have items, with their ``cost``."""
    return prescription_costs(wh).join(wh["prescription"], "prescription_id")


def _costs_with_year_month(wh: Warehouse) -> DataFrame:
    return with_year_and_month(_costed_prescriptions(wh), wh, "date_id")


def _weighted_sum(measure: str) -> Column:
    return F.sum(F.col(measure) * F.col("times"))


def _monthly_spend(bookings: DataFrame, wh: Warehouse) -> DataFrame:
    booking_costs = join_parent(
        bookings, wh, "prescription", _costs_with_year_month(wh)
    )
    return booking_costs.groupBy("patient_id", "year", "month").agg(
        F.sum("cost").alias("spend")
    )


def covered_patient_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each covered patient's monthly medication spend, with its year-to-date sum and mean.

    Spend is attributed to the prescription month, once per booking that references it. Months
    without prescriptions have no row and do not lower the mean.

    Other patients' bookings are filtered out before the shuffle, using a broadcast join when the
    patient table is small and a bounded-size Bloom filter otherwise.
    """
    wh = Warehouse(spark, source)
    if is_auto_broadcast(wh["patient"]):
        monthly = _monthly_spend(filter_covered_patients(wh["appointment"], wh), wh)
    else:
        prefiltered = prefilter_covered_patients(wh["appointment"], wh)
        monthly = filter_covered_patients(_monthly_spend(prefiltered, wh), wh)
    return (
        monthly.withColumn(
            "ytd_spend", F.sum("spend").over(year_to_date_window("patient_id"))
        )
        .withColumn(
            "ytd_avg_spend", F.avg("spend").over(year_to_date_window("patient_id"))
        )
        .orderBy(asc_nulls_last("patient_id", "year", "month"))
    )


def prescribing_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Rank specialties by items prescribed, with their share of total medication spend.

    Prescriptions count once per booking, including undated ones. An item without a medication
    adds to ``spend`` but not to ``items``.
    """
    wh = Warehouse(spark, source)
    item_totals = aggregate_per_prescription(
        wh["prescription_item"], items=F.count("medication_id"), cost=F.sum("price")
    )
    prescriptions = prescribing_specialties(wh).join(item_totals, "prescription_id")
    return (
        with_name(prescriptions, wh, "specialty")
        .groupBy("specialty_name")
        .agg(
            _weighted_sum("items").alias("items"), _weighted_sum("cost").alias("spend")
        )
        .withColumn("pct_of_spend", percent_of_total("spend", digits=3))
        .orderBy(desc_with_tie_breaks("items", "specialty_name"))
    )


def reimbursement_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription's cost with every reimbursement and its delay in days.

    A prescription has one row per payment, each with its full cost, or one row if it is unpaid.
    A reference to an invalid date fails the job.
    """
    wh = Warehouse(spark, source)
    prescriptions = with_calendar_row(
        _costed_prescriptions(wh), wh, "date_id", "prescribed"
    )
    return (
        with_calendar_row(
            left_join_payments(prescriptions, wh), wh, "date_id", "paid", "left"
        )
        .withColumns(
            {"prescribed_on": date_of("prescribed"), "paid_on": date_of("paid")}
        )
        .orderBy("prescription_id", "payment_id")
        .withColumnRenamed("amount", "reimbursed")
        .select("prescription_id", "cost", "reimbursed", "prescribed_on", "paid_on")
        .withColumn("delay_days", F.datediff("paid_on", "prescribed_on"))
    )


def monthly_cost_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compare historical cost, cost at current prices and reimbursements by payment month.

    A prescription's costs count once per payment. Unpaid prescriptions and undated payments
    are grouped under a null month, which counts toward the totals. Items without a known medication
    are excluded. The gap is historical minus current cost, so it is negative when prices rose.
    """
    wh = Warehouse(spark, source)
    payments = (
        with_year_and_month(wh["payment"], wh, "date_id", "left")
        .groupBy("prescription_id", "year", "month")
        .agg(F.count("*").alias("times"), F.sum("amount").alias("amount"))
    )
    monthly = (
        repriced_prescriptions(wh)
        .join(payments, "prescription_id", "left")
        .fillna(1, "times")
        .groupBy("year", "month")
        .agg(
            _weighted_sum("historical_cost").alias("historical_cost"),
            _weighted_sum("current_cost").alias("current_cost"),
            F.sum("amount").alias("reimbursed"),
        )
        .withColumn("total_historical_cost", group_total("historical_cost"))
        .withColumn("total_current_cost", group_total("current_cost"))
    )
    gap = F.col("historical_cost") - F.col("current_cost")
    total_gap = F.col("total_historical_cost") - F.col("total_current_cost")
    return monthly.orderBy(asc_nulls_last("year", "month")).select(
        month_start_or_raise().alias("payment_month"),
        "historical_cost",
        "current_cost",
        "reimbursed",
        gap.alias("cost_gap"),
        percentage(gap, F.col("historical_cost")).alias("cost_gap_pct"),
        "total_historical_cost",
        "total_current_cost",
        total_gap.alias("total_gap"),
        percentage(total_gap, F.col("total_historical_cost")).alias("total_gap_pct"),
    )


def specialty_spend_ytd(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and year-to-date medication spend per specialty.

    Spend is attributed to the prescription month, once per booking that references it.
    """
    wh = Warehouse(spark, source)
    prescriptions = prescribing_specialties(wh).join(
        _costs_with_year_month(wh), "prescription_id"
    )
    return (
        with_name(prescriptions, wh, "specialty")
        .groupBy("specialty_name", "year", "month")
        .agg(_weighted_sum("cost").alias("spend"))
        .withColumn(
            "ytd_spend", F.sum("spend").over(year_to_date_window("specialty_name"))
        )
        .orderBy(asc_nulls_last("specialty_name", "year", "month"))
    )
