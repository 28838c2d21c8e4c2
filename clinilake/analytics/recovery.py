"""Medication cost recovery rates and payment timing. Each cost and payment is counted once."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.analytics.medications import medication_price_index
from clinilake.functions.dates import month_start, calendar_months_between
from clinilake.functions.measures import (
    assign_band,
    group_total,
    zero_if_null,
    cumulative_window,
    sum_columns,
)
from clinilake.operators.ranking import day_percentiles
from clinilake.plans.dimensions import join_parent, with_name
from clinilake.plans.prescriptions import (
    AS_OF_DATE,
    claim_booking_values,
    dated_payments,
    dated_prescriptions,
    first_payments,
    prescribing_specialties,
    prescription_costs,
    with_cost_and_paid,
    with_prescribed_date,
)
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse

# Maps each aging band for unpaid balances to its inclusive upper bound in days.
AGING_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}
OLDEST_AGING_BAND = ">365"


def _get_prescriptions_as_of(wh: Warehouse, as_of: datetime.date) -> DataFrame:
    return dated_prescriptions(wh).filter(F.col("prescribed_on") <= as_of)


def net_cost_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost recovery rate per prescription month.

    Undated prescriptions are grouped under a null month. Prescriptions with a positive cost are
    also counted as unpaid, underpaid or settled.
    """
    wh = Warehouse(spark, source)
    cost, paid = F.col("cost"), F.col("paid")
    return (
        with_cost_and_paid(dated_prescriptions(wh, "left"), wh)
        .groupBy(month_start("prescribed_on").alias("month_start"))
        .agg(
            F.count("*").alias("prescriptions"),
            F.sum(cost).alias("cost"),
            F.sum(paid).alias("reimbursed"),
            F.try_divide(F.sum(paid), F.sum(cost)).alias("recovery_rate"),
            F.count_if((cost > 0) & (paid <= 0)).alias("unpaid"),
            F.count_if((paid > 0) & (paid < cost)).alias("underpaid"),
            F.count_if((cost > 0) & (paid >= cost)).alias("settled"),
        )
    )


def _sum_allocated_amounts(amount_col: str) -> Column:
    """Sum ``amount_col`` divided by ``sharers`` so that offsetting shares total exactly zero."""
    quotient = F.call_function("div", F.col(amount_col), F.col("sharers"))
    fraction = (F.col(amount_col) % F.col("sharers")).cast("double") / F.col("sharers")
    return F.sum(quotient) + F.round(F.sum(fraction), 12)


def allocated_recovery_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate cost and reimbursements to specialties, splitting prescriptions across bookings.

    Amounts with no named specialty are grouped under a null name, so the rows reconcile to the
    totals. Shares with the same denominator are summed as integers and divided only once.
    """
    wh = Warehouse(spark, source)
    shares_df = prescribing_specialties(wh, "left").withColumn(
        "sharers", group_total("times", "prescription_id")
    )
    allocations_df = with_cost_and_paid(wh["prescription"], wh).join(
        shares_df, "prescription_id", "left"
    )
    weight = F.col("times").cast("decimal(18,0)")
    return (
        with_name(
            allocations_df.fillna(1, ["times", "sharers"]), wh, "specialty", "left"
        )
        .groupBy("specialty_name", "sharers")
        .agg(
            F.sum(weight * F.col("cost")).alias("cost"),
            F.sum(weight * F.col("paid")).alias("paid"),
        )
        .groupBy("specialty_name")
        .agg(
            _sum_allocated_amounts("cost").alias("cost"),
            _sum_allocated_amounts("paid").alias("reimbursed"),
        )
        .withColumn("recovery_rate", F.try_divide("reimbursed", "cost"))
    )


def receivables_aging(
    spark: SparkSession, source: Source, *, as_of: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Compute outstanding payer balances for covered patients by facility and prescription age.

    A prescription is attributed to the facility of its first booking by a covered patient. Payments
    dated after ``as_of`` are ignored; undated payments and reversals are included.
    """
    wh = Warehouse(spark, source)
    payments_df = dated_payments(wh, "left").filter(
        F.col("paid_on").isNull() | (F.col("paid_on") <= as_of)
    )
    claimable_df = _get_prescriptions_as_of(wh, as_of).join(
        claim_booking_values(wh, "facility_id"), "prescription_id"
    )
    age_days = F.datediff(F.lit(as_of), "prescribed_on")
    return (
        with_cost_and_paid(claimable_df, wh, payments_df)
        .withColumn("balance", F.col("cost") - F.col("paid"))
        .filter(F.col("balance") > 0)
        .groupBy(
            "facility_id",
            assign_band(age_days, AGING_BANDS, OLDEST_AGING_BAND).alias("age_band"),
        )
        .agg(
            F.count("*").alias("prescriptions"),
            *sum_columns("balance"),
            F.max(age_days).alias("oldest_days")
        )
    )


def recovery_triangle(
    spark: SparkSession, source: Source, *, as_of: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Compute cumulative reimbursements by monthly prescription cohort and lag, up to ``as_of``.

    A payment dated before its prescription's month is counted at lag 0.
    """
    wh = Warehouse(spark, source)
    cohorts_df = _get_prescriptions_as_of(wh, as_of).withColumn(
        "cohort_month", month_start("prescribed_on")
    )
    lag_months = F.greatest(
        calendar_months_between("paid_on", "cohort_month"), F.lit(0)
    )
    paid_by_lag_df = (
        join_parent(dated_payments(wh), wh, "prescription", cohorts_df)
        .filter(F.col("paid_on") <= as_of)
        .groupBy("cohort_month", lag_months.alias("lag_months"))
        .agg(F.sum("amount").alias("paid"))
    )
    all_lags = F.sequence(
        F.lit(0), calendar_months_between(F.lit(as_of), "cohort_month")
    )
    running_window = cumulative_window(
        Window.partitionBy("cohort_month").orderBy("lag_months")
    )
    return (
        cohorts_df.join(prescription_costs(wh), "prescription_id", "left")
        .groupBy("cohort_month")
        .agg(*sum_columns("cost"))
        .withColumn("lag_months", F.explode(all_lags))
        .join(paid_by_lag_df, ["cohort_month", "lag_months"], "left")
        .fillna(0, ["cost", "paid"])
        .withColumn("paid_to_date", F.sum("paid").over(running_window))
        .withColumn("recovered_share", F.try_divide("paid_to_date", "cost"))
    )


def reimbursement_value_lost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly reimbursement value lost to inflation between prescription and payment.

    ``needed`` is the amount required to buy as much medication as the payments would have bought
    when it was prescribed, based on ``medication_price_index``. Payments are excluded if the
    prescription month or the payment month has no index.
    """
    wh = Warehouse(spark, source)
    price_index_df = materialize(
        medication_price_index(spark, wh).select("month_start", "price_index")
    )
    cash_flows_df = (
        with_prescribed_date(dated_payments(wh), wh)
        .groupBy(month_start("prescribed_on"), month_start("paid_on"))
        .agg(zero_if_null(F.sum("amount")))
        .toDF("prescription_month", "payment_month", "reimbursed")
    )
    adjusted_amount = F.col("reimbursed") * (
        F.col("index_when_paid") / F.col("index_when_prescribed")
    )
    return (
        cash_flows_df.join(
            price_index_df.toDF("prescription_month", "index_when_prescribed"),
            "prescription_month",
        )
        .join(price_index_df.toDF("payment_month", "index_when_paid"), "payment_month")
        .groupBy("payment_month")
        .agg(*sum_columns("reimbursed"), F.sum(adjusted_amount).alias("needed"))
        .withColumn("value_lost", F.col("needed") - F.col("reimbursed"))
    )


def time_to_payment_curve(
    spark: SparkSession, source: Source, *, as_of: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier share of each year's prescriptions still unpaid, by days elapsed.

    A prescription that is unpaid on ``as_of`` is right-censored at that date.
    """
    wh = Warehouse(spark, source)
    duration = F.datediff(F.least("first_paid_on", F.lit(as_of)), "prescribed_on")
    durations_df = (
        _get_prescriptions_as_of(wh, as_of)
        .join(first_payments(wh), "prescription_id", "left")
        .withColumn("duration_days", F.greatest(duration, F.lit(0)))
        .groupBy(F.year("prescribed_on").alias("year"), "duration_days")
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("first_paid_on") <= as_of).alias("paid"),
        )
    )
    running_window = cumulative_window(
        Window.partitionBy("year").orderBy("duration_days")
    )
    prior_exits = F.sum("ended").over(running_window) - F.col("ended")
    conditional_survival = 1 - F.col("paid") / F.col("at_risk")
    return (
        durations_df.withColumn("at_risk", group_total("ended", "year") - prior_exits)
        .filter(F.col("paid") > 0)
        .withColumn(
            "unpaid_share", F.product(conditional_survival).over(running_window)
        )
        .select("year", "duration_days", "at_risk", "paid", "unpaid_share")
    )


def approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of days from prescription to payment, per payment month and overall.

    The overall row has a null month. Delays are whole days, so a histogram is as compact and
    mergeable as a quantile sketch while giving exact results.
    """
    wh = Warehouse(spark, source)
    delays_df = with_prescribed_date(dated_payments(wh), wh).select(
        month_start("paid_on").alias("month_start"),
        F.datediff("paid_on", "prescribed_on").alias("days"),
    )
    histogram_df = delays_df.groupingSets(
        [["month_start", "days"], ["days"]], "month_start", "days"
    ).agg(F.count("*").alias("payments"))
    return day_percentiles(histogram_df, ["month_start"], "payments").drop("mean_days")
