"""Drilldowns of the spend reports by prescription and medication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import year_and_month
from clinilake.functions.measures import (
    percentage,
    rounded_ratio,
    sum_columns,
    year_to_date_window,
)
from clinilake.plans.prescriptions import (
    claim_booking_values,
    dated_items,
    dated_prescriptions,
    prescription_costs,
    repriced_prescriptions,
    with_cost_and_paid,
)
from clinilake.sources.warehouse import Source, Warehouse


def cost_by_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Sum line item prices per prescription; the cost is null if no item has a price."""
    return prescription_costs(Warehouse(spark, source))


def cost_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly count and total cost of prescriptions that have line items."""
    wh = Warehouse(spark, source)
    return (
        prescription_costs(wh)
        .join(dated_prescriptions(wh), "prescription_id")
        .groupBy(*year_and_month("prescribed_on"))
        .agg(F.count("*").alias("prescriptions"), *sum_columns("cost"))
    )


def recovery_by_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription's cost, amount paid and recovery rate (null if the cost is zero)."""
    wh = Warehouse(spark, source)
    totals_df = with_cost_and_paid(wh["prescription"].select("prescription_id"), wh)
    return totals_df.withColumn("recovery_rate", F.try_divide("paid", "cost"))


def price_gap_by_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Compute historical minus current cost per prescription, as an amount and a percentage."""
    cost_gap = F.col("historical_cost") - F.col("current_cost")
    return repriced_prescriptions(Warehouse(spark, source)).select(
        "prescription_id",
        "historical_cost",
        "current_cost",
        cost_gap.alias("cost_gap"),
        percentage(cost_gap, F.col("historical_cost")).alias("cost_gap_pct"),
    )


def claims_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, cost and amount paid of claimable prescriptions per covered patient.

    A shared prescription is counted once, for the covered patient who booked first.
    """
    wh = Warehouse(spark, source)
    return (
        claim_booking_values(wh, "patient_id")
        .transform(with_cost_and_paid, wh)
        .groupBy("patient_id")
        .agg(F.count("*").alias("prescriptions"), *sum_columns("cost", "paid"))
    )


def medication_price_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and priced line items per medication."""
    grouped_items = Warehouse(spark, source)["prescription_item"].groupBy(
        "medication_id"
    )
    return grouped_items.agg(
        F.count("*").alias("items"), F.count("price").alias("priced_items")
    )


def medication_mean_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each medication's mean prescribed price, rounded half away from zero to 2 decimals."""
    grouped_items = Warehouse(spark, source)["prescription_item"].groupBy(
        "medication_id"
    )
    return grouped_items.agg(
        rounded_ratio(F.sum("price"), F.count("price")).alias("mean_price")
    )


def _get_monthly_medication_spend(spark: SparkSession, source: Source) -> DataFrame:
    items_df = dated_items(Warehouse(spark, source))
    grouped_items = items_df.groupBy("medication_id", *year_and_month("prescribed_on"))
    return grouped_items.agg(F.sum("price").alias("spend"))


def medication_spend_ytd(spark: SparkSession, source: Source) -> DataFrame:
    """Return each medication's monthly spend with its year-to-date total."""
    ytd_spend = F.sum("spend").over(year_to_date_window("medication_id"))
    return _get_monthly_medication_spend(spark, source).withColumn(
        "ytd_spend", ytd_spend
    )


def medication_mean_spend_ytd(spark: SparkSession, source: Source) -> DataFrame:
    """Return each medication's monthly spend with its year-to-date mean over months with spend."""
    ytd_avg_spend = F.avg("spend").over(year_to_date_window("medication_id"))
    return _get_monthly_medication_spend(spark, source).withColumn(
        "ytd_avg_spend", ytd_avg_spend
    )
