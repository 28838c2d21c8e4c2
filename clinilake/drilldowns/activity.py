"""Drilldowns of the booking reports by doctor, facility and status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import year_and_month
from clinilake.functions.measures import (
    group_total,
    zero_if_null,
    percent_of_total,
    percentage,
    rounded_ratio,
)
from clinilake.functions.ordering import asc_nulls_last, desc_with_tie_breaks
from clinilake.functions.status import is_cancelled, outcome_counts
from clinilake.operators.joins import cross_join_distinct
from clinilake.plans.bookings import dated_bookings
from clinilake.plans.dimensions import (
    with_name,
    with_specialty_name,
    with_year_and_month,
)
from clinilake.sources.warehouse import Source, Warehouse


def statuses_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct appointment statuses, including null."""
    return Warehouse(spark, source)["appointment"].select("status").distinct()


def status_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct status with its upper-case form, which the no-show check uses."""
    return statuses_in_use(spark, source).withColumn("upper_status", F.upper("status"))


def bookings_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per raw status value."""
    bookings_df = Warehouse(spark, source)["appointment"]
    return bookings_df.groupBy("status").agg(*outcome_counts("appointments"))


def booking_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return overall outcome counts as a single row, even if the warehouse is empty."""
    return Warehouse(spark, source)["appointment"].agg(*outcome_counts())


def facility_specialty_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Count outcomes per facility and specialty name, keeping null keys as their own groups."""
    wh = Warehouse(spark, source)
    bookings_df = with_specialty_name(wh["appointment"], wh)
    return bookings_df.groupBy("facility_id", "specialty_name").agg(*outcome_counts())


def facility_share_of_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's booking count with the network-wide total."""
    return (
        Warehouse(spark, source)["appointment"]
        .groupBy("facility_id")
        .agg(*outcome_counts("appointments"))
        .withColumn("network_appointments", group_total("appointments"))
    )


def facility_attendance_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of each facility's bookings that were attended."""
    return (
        Warehouse(spark, source)["appointment"]
        .groupBy("facility_id")
        .agg(*outcome_counts("appointments", "attended"))
        .withColumn(
            "attendance_pct", percentage(F.col("attended"), F.col("appointments"))
        )
    )


def facility_bookings_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each facility's bookings per distinct patient, rounded exactly to 2 decimals."""
    bookings_per_patient = rounded_ratio(F.col("appointments"), F.col("patients"))
    return (
        Warehouse(spark, source)["appointment"]
        .groupBy("facility_id")
        .agg(
            *outcome_counts("appointments"),
            F.count_distinct("patient_id").alias("patients")
        )
        .withColumn("appointments_per_patient", bookings_per_patient)
    )


def facility_monthly_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per facility and month, with the count for its previous non-empty month."""
    month_window = Window.partitionBy("facility_id").orderBy("year", "month")
    return (
        dated_bookings(Warehouse(spark, source))
        .groupBy("facility_id", *year_and_month("scheduled_on"))
        .agg(*outcome_counts("appointments"))
        .withColumn("previous_appointments", F.lag("appointments").over(month_window))
    )


def facility_monthly_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancellations per facility and month, with the facility's total for that year."""
    return (
        dated_bookings(Warehouse(spark, source))
        .filter(is_cancelled())
        .groupBy("facility_id", *year_and_month("scheduled_on"))
        .agg(F.count("*").alias("cancellations"))
        .withColumn("year_total", group_total("cancellations", "facility_id", "year"))
    )


def facility_cancellation_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each facility's cancellations by known reason, as counts and percentages."""
    wh = Warehouse(spark, source)
    return (
        with_name(wh["appointment"].filter(is_cancelled()), wh, "cancellation_reason")
        .groupBy("facility_id", "reason_name")
        .agg(F.count("*").alias("cancellations"))
        .withColumn("pct_of_facility", percent_of_total("cancellations", "facility_id"))
    )


def doctors_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct doctors per specialty name, including those with no bookings."""
    wh = Warehouse(spark, source)
    staff_df = with_name(wh["doctor_specialty"], wh, "specialty")
    return staff_df.groupBy("specialty_name").agg(
        F.count_distinct("doctor_id").alias("doctors")
    )


def facility_demand_and_doctors(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per facility and named specialty, with that specialty's doctors network-wide."""
    return (
        facility_specialty_bookings(spark, source)
        .join(doctors_by_specialty(spark, source), "specialty_name")
        .select("facility_id", "specialty_name", "appointments", "doctors")
    )


def staff_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List practices (doctor-specialty pairs) sorted by specialty name and doctor, nulls last."""
    wh = Warehouse(spark, source)
    columns = ("specialty_name", "doctor_id", "doctor_specialty_id")
    staff_df = with_name(wh["doctor_specialty"], wh, "specialty", "left")
    return staff_df.select(*columns).orderBy(asc_nulls_last(*columns))


def practice_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count outcomes for each practice that has bookings."""
    bookings_df = Warehouse(spark, source)["appointment"]
    return bookings_df.groupBy("doctor_specialty_id").agg(*outcome_counts())


def busiest_practices(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``practice_outcomes`` sorted by attended bookings in descending order."""
    outcomes_df = practice_outcomes(spark, source)
    return outcomes_df.orderBy(desc_with_tie_breaks("attended", "doctor_specialty_id"))


def practice_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per practice, returning zero for practices with none."""
    return (
        Warehouse(spark, source)["doctor_specialty"]
        .join(practice_outcomes(spark, source), "doctor_specialty_id", "left")
        .select(
            "doctor_specialty_id",
            "doctor_id",
            zero_if_null("appointments").alias("appointments"),
        )
    )


def practice_months(spark: SparkSession, source: Source) -> DataFrame:
    """Cross join practices with the distinct month numbers in the calendar."""
    wh = Warehouse(spark, source)
    months_df = wh["calendar"].withColumnRenamed("month_no", "month")
    return cross_join_distinct(
        wh["doctor_specialty"].select("doctor_specialty_id"), months_df, "month"
    )


def practice_monthly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per practice and month number, filling missing combinations with zero."""
    wh = Warehouse(spark, source)
    join_keys = ["doctor_specialty_id", "month"]
    bookings_df = with_year_and_month(wh["appointment"], wh, "scheduled_date_id")
    demand_df = bookings_df.groupBy(*join_keys).agg(F.count("*").alias("demand"))
    return (
        practice_months(spark, source)
        .join(demand_df, join_keys, "left")
        .fillna(0, "demand")
    )
