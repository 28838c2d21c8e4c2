"""Row-level listings for auditing the metrics in the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import month_start_or_raise
from clinilake.functions.ordering import asc_nulls_last
from clinilake.functions.status import is_cancelled, is_no_show
from clinilake.plans.bookings import dated_bookings, with_requested_date
from clinilake.plans.dimensions import (
    date_of,
    join_parent,
    with_calendar_row,
    with_coverage,
    with_date,
    with_name,
    with_specialty_name,
    with_year_and_month,
)
from clinilake.plans.prescriptions import (
    dated_payments,
    filter_has_prescription_id,
    prescribing_specialties,
    left_join_payments,
)
from clinilake.reports.appointments import wait_band
from clinilake.sources.warehouse import Source, Warehouse


def all_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full appointment table."""
    return Warehouse(spark, source)["appointment"]


def cancelled_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments the reports count as cancelled (case- and whitespace-sensitive)."""
    return all_bookings(spark, source).filter(is_cancelled())


def missed_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments the reports count as no-shows (case-insensitive)."""
    return all_bookings(spark, source).filter(is_no_show())


def prescribing_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments that reference a prescription."""
    return filter_has_prescription_id(all_bookings(spark, source))


def claimable_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments that reference a prescription and whose patient has coverage."""
    wh = Warehouse(spark, source)
    return (
        with_coverage(wh["appointment"], wh)
        .filter(F.col("has_coverage") & F.col("prescription_id").isNotNull())
        .select("appointment_id", "prescription_id", "patient_id")
    )


def covered_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return patients with coverage, excluding those whose coverage is null."""
    return Warehouse(spark, source)["patient"].filter("has_coverage")


def booking_facilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the facility name for each appointment with a matching facility."""
    wh = Warehouse(spark, source)
    return with_name(wh["appointment"], wh, "facility").select(
        "appointment_id", "facility_name"
    )


def booking_specialties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the specialty name for each appointment that joins to a specialty via its doctor."""
    wh = Warehouse(spark, source)
    return with_specialty_name(wh["appointment"], wh).select(
        "appointment_id", "specialty_name"
    )


def booking_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested and scheduled dates of each appointment where both are valid."""
    wh = Warehouse(spark, source)
    bookings_df = with_requested_date(dated_bookings(wh), wh)
    return bookings_df.select("appointment_id", "requested_on", "scheduled_on")


def booking_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days from request to scheduled date; negative values are data entry errors."""
    wait_days = F.datediff("scheduled_on", "requested_on").alias("wait_days")
    return booking_dates(spark, source).select("appointment_id", wait_days)


def booking_wait_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each known wait to its band in the waiting-time report."""
    return booking_waits(spark, source).withColumn(
        "wait_band", wait_band(F.col("wait_days"))
    )


def specialty_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line item per prescribing specialty, with its multiplicity in ``times``.

    This is the many-to-many join of bookings and line items behind the spend reports. Duplicates
    are stored as a count to avoid quadratic fan-out on prescriptions with many bookings and items.
    """
    wh = Warehouse(spark, source)
    items_df = join_parent(
        wh["prescription_item"], wh, "prescription", prescribing_specialties(wh)
    )
    return items_df.select("item_id", "specialty_id", "medication_id", "price", "times")


def prescription_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of each prescription with a calendar row; an invalid date fails the job."""
    wh = Warehouse(spark, source)
    prescriptions_df = with_calendar_row(
        wh["prescription"], wh, "date_id", "prescribed"
    )
    return prescriptions_df.select(
        "prescription_id", date_of("prescribed").alias("prescribed_on")
    )


def prescription_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Left join prescriptions to payments; an unpaid prescription gets one row with nulls."""
    wh = Warehouse(spark, source)
    joined_df = left_join_payments(wh["prescription"].select("prescription_id"), wh)
    return joined_df.select("prescription_id", "payment_id", "date_id", "amount")


def prescription_payment_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``prescription_payments`` with each payment's date, or null if it has no valid date."""
    payments_df = prescription_payments(spark, source)
    return with_date(
        payments_df, Warehouse(spark, source), "date_id", "paid_on", "left"
    )


def payment_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payments with their reimbursed amount and a reversal flag."""
    return Warehouse(spark, source)["payment"].select(
        "payment_id",
        "prescription_id",
        F.col("amount").alias("reimbursed"),
        (F.col("amount") < 0).alias("is_reversal"),
    )


def payment_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month to which the cost recovery report attributes each payment."""
    wh = Warehouse(spark, source)
    payments_df = with_year_and_month(wh["payment"], wh, "date_id", "left")
    return payments_df.select(
        "payment_id", month_start_or_raise().alias("payment_month")
    )


def payments_in_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Sort payments by ascending date, nulls last; date IDs are not in chronological order."""
    payments_df = dated_payments(Warehouse(spark, source), "left")
    return payments_df.orderBy(asc_nulls_last("paid_on", "payment_id")).drop("paid_on")
