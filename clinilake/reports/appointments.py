"""Standard booking reports: demand, attendance, no-shows and cancellations.

The reports group by name, so dimension rows that share a name are merged. Bookings are aggregated
before joining to the patient table, and window functions only run on aggregated rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.measures import (
    assign_band,
    group_total,
    percent_of_total,
    percentage,
    rounded_ratio,
    sum_columns,
)
from clinilake.functions.ordering import asc_nulls_last, desc_with_tie_breaks
from clinilake.functions.status import (
    is_attended,
    is_cancelled,
    is_no_show,
    outcome_counts,
)
from clinilake.operators.joins import cross_join_distinct
from clinilake.plans.dimensions import (
    date_of,
    filter_covered_patients,
    with_calendar_row,
    with_coverage,
    with_name,
    with_doctor_specialty,
    with_specialty_name,
    with_year_and_month,
)
from clinilake.sources.warehouse import Source, Warehouse

# Band labels for the wait time report, each mapped to its inclusive upper bound in days.
WAIT_BANDS = {"Error registro": -1, "0-7 días": 7, "8-14 días": 14, "15-30 días": 30}
LONGEST_WAIT_BAND = ">30 días"


def wait_band(days: Column) -> Column:
    return assign_band(days, WAIT_BANDS, LONGEST_WAIT_BAND)


def no_shows_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each specialty's no-shows by patient coverage: covered, uncovered or unknown.

    ``pct_of_specialty`` is a share of the specialty's no-shows, not a no-show rate; for the
    rate, see ``analytics.no_show_rates``.
    """
    wh = Warehouse(spark, source)
    no_shows = with_doctor_specialty(
        wh["appointment"].filter(is_no_show()), wh, "specialty_id"
    )
    per_patient = no_shows.groupBy("patient_id", "specialty_id").agg(
        F.count("*").alias("no_shows")
    )
    return (
        with_name(with_coverage(per_patient, wh), wh, "specialty")
        .groupBy("specialty_name", "has_coverage")
        .agg(*sum_columns("no_shows"))
        .withColumn("pct_of_specialty", percent_of_total("no_shows", "specialty_name"))
        .orderBy(asc_nulls_last("specialty_name", "has_coverage"))
    )


def monthly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per specialty and month number, zero-filled, with the previous month's count.

    The year is ignored: all Januaries are combined, and January never follows December. For
    consecutive calendar months, see ``analytics.demand_trend``.
    """
    wh = Warehouse(spark, source)
    per_doctor_specialty = (
        with_year_and_month(wh["appointment"], wh, "scheduled_date_id")
        .groupBy("doctor_specialty_id", "month")
        .agg(F.count("*").alias("demand"))
    )
    with_specialty = with_specialty_name(per_doctor_specialty, wh)
    demand = with_specialty.groupBy("month", "specialty_name").agg(
        *sum_columns("demand")
    )
    specialties = wh["specialty"].select("specialty_name").distinct()
    grid = cross_join_distinct(
        specialties, wh["calendar"].withColumnRenamed("month_no", "month"), "month"
    )
    month_window = Window.partitionBy("specialty_name").orderBy(asc_nulls_last("month"))
    return (
        grid.join(demand, ["month", "specialty_name"], "left")
        .fillna(0, "demand")
        .withColumn("previous_demand", F.lag("demand").over(month_window))
        .orderBy(asc_nulls_last("specialty_name", "month"))
    )


def covered_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Count the bookings, of any status, made by patients who have coverage.

    Counts bookings, not distinct patients, and returns one row even for an empty warehouse.
    """
    wh = Warehouse(spark, source)
    per_patient = wh["appointment"].groupBy("patient_id").count()
    covered = filter_covered_patients(per_patient, wh)
    return covered.agg(F.sum("count").alias("covered_appointments")).fillna(0)


def attendance_by_wait(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the attendance rate by wait time between the requested and scheduled dates.

    Bookings whose date id has no matching calendar row are dropped, while those with an incomplete
    calendar row fall into the longest band. A reference to an invalid date fails the job. Bands are
    sorted lexicographically, so ``15-30 días`` comes before ``8-14 días``.
    """
    wh = Warehouse(spark, source)
    bookings = with_calendar_row(
        wh["appointment"], wh, "requested_date_id", "requested"
    )
    bookings = with_calendar_row(bookings, wh, "scheduled_date_id", "scheduled")
    # Evaluate both dates in an array so a null in one does not short-circuit validating the other.
    wait_days = F.datediff(F.element_at("dates", 2), F.element_at("dates", 1))
    return (
        bookings.withColumn(
            "dates", F.array(date_of("requested"), date_of("scheduled"))
        )
        .withColumn("wait_days", wait_days)
        .groupBy(wait_band(F.col("wait_days")).alias("wait_band"))
        .agg(*outcome_counts("appointments", "attended"))
        .withColumn(
            "attendance_pct", percentage(F.col("attended"), F.col("appointments"))
        )
        .orderBy("wait_band")
    )


def specialty_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compare specialties by bookings, attended bookings, doctors and bookings per doctor.

    Specialties with no name or no bookings are excluded.
    """
    wh = Warehouse(spark, source)
    per_doctor_specialty = (
        wh["appointment"]
        .groupBy("doctor_specialty_id")
        .agg(*outcome_counts("appointments", "attended"))
    )
    doctor_workload = wh["doctor_specialty"].join(
        per_doctor_specialty, "doctor_specialty_id", "left"
    )
    appointments_per_doctor = rounded_ratio(F.col("appointments"), F.col("doctors"))
    return (
        with_name(doctor_workload, wh, "specialty")
        .groupBy("specialty_name")
        .agg(
            *sum_columns("appointments", "attended"),
            F.count_distinct("doctor_id").alias("doctors")
        )
        .dropna(subset=["specialty_name", "appointments"])
        .withColumn("appointments_per_doctor", appointments_per_doctor)
        .orderBy(desc_with_tie_breaks("appointments_per_doctor", "specialty_name"))
    )


def cancellations_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Break down cancellations by reason.

    Cancellations without a known reason are excluded from both the rows and the total, so the
    total can be lower than in ``cancellations_by_month``.
    """
    wh = Warehouse(spark, source)
    cancelled = wh["appointment"].filter(is_cancelled())
    return (
        with_name(cancelled, wh, "cancellation_reason")
        .groupBy("reason_name")
        .agg(F.count("*").alias("cancellations"))
        .withColumn("pct_of_cancellations", percent_of_total("cancellations"))
        .orderBy(desc_with_tie_breaks("cancellations", "reason_name"))
    )


def cancellations_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancellations per scheduled month, with their all-time share and the yearly total.

    The share is not a cancellation rate; for the rate, see ``analytics.cancellation_rates``.
    """
    wh = Warehouse(spark, source)
    cancelled = wh["appointment"].filter(is_cancelled())
    return (
        with_year_and_month(cancelled, wh, "scheduled_date_id")
        .groupBy("month", "year")
        .agg(F.count("*").alias("cancellations"))
        .withColumn("pct_of_cancellations", percent_of_total("cancellations"))
        .withColumn("year_total", group_total("cancellations", "year"))
        .orderBy(asc_nulls_last("year", "month"))
    )


def attendance_by_facility(spark: SparkSession, source: Source) -> DataFrame:
    """Rank facilities by attended bookings.

    Counts bookings; for distinct patients, see ``analytics.facility_patient_turnover``.
    """
    wh = Warehouse(spark, source)
    return (
        with_name(wh["appointment"].filter(is_attended()), wh, "facility")
        .groupBy("facility_name")
        .agg(F.count("*").alias("attended"))
        .orderBy(desc_with_tie_breaks("attended", "facility_name"))
    )
