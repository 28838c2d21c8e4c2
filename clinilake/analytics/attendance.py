"""No-show and cancellation analytics: rates, time patterns, streaks and return visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    is_valid_time,
    utc_timestamp,
    year_and_month,
)
from clinilake.functions.measures import zero_if_null, sum_columns
from clinilake.functions.status import (
    is_attended,
    is_cancelled,
    is_attended_or_no_show,
    is_no_show,
    no_show_rate,
    outcome_counts,
)
from clinilake.operators.joins import skew_join
from clinilake.operators.sequences import find_consecutive_runs
from clinilake.plans.bookings import (
    dated_bookings,
    patient_timeline,
    with_scheduled_date,
)
from clinilake.plans.dimensions import with_coverage, with_name, with_doctor_specialty
from clinilake.sources.warehouse import Source, Warehouse


def no_show_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the no-show rate per specialty, coverage and year.

    The rate is no-shows divided by attended plus no-show bookings. Dimensions are left-joined,
    so bookings with missing attributes are grouped under null rather than dropped.
    """
    wh = Warehouse(spark, source)
    bookings = with_scheduled_date(
        wh["appointment"].filter(is_attended_or_no_show()), wh, "left"
    )
    per_patient = (
        with_doctor_specialty(bookings, wh, "specialty_id", how="left")
        .groupBy("patient_id", "specialty_id", F.year("scheduled_on").alias("year"))
        .agg(*outcome_counts("attended", "no_shows"))
    )
    return (
        with_name(with_coverage(per_patient, wh, "left"), wh, "specialty", "left")
        .groupBy("specialty_name", "has_coverage", "year")
        .agg(*sum_columns("attended", "no_shows"))
        .withColumn("no_show_rate", no_show_rate())
    )


def cancellation_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each facility's monthly cancellation rate and most frequent non-null reason.

    Ties are broken by reason name in ascending order.
    """
    wh = Warehouse(spark, source)
    reason_if_cancelled = F.when(is_cancelled(), F.col("reason_id"))
    bookings = dated_bookings(wh).withColumn("reason_id", reason_if_cancelled)
    per_reason = (
        with_name(bookings, wh, "cancellation_reason", "left")
        .groupBy("facility_id", *year_and_month("scheduled_on"), "reason_name")
        .agg(*outcome_counts("appointments", "cancelled"))
    )
    reason_sort_key = F.struct(-F.col("cancelled"), "reason_name", "cancelled")
    top_reason = F.min(F.when(F.col("reason_name").isNotNull(), reason_sort_key))
    return per_reason.groupBy("facility_id", "year", "month").agg(
        *sum_columns("appointments"),
        F.sum("cancelled").alias("cancellations"),
        (F.sum("cancelled") / F.sum("appointments")).alias("cancellation_rate"),
        top_reason["reason_name"].alias("top_reason"),
        zero_if_null(top_reason["cancelled"]).alias("top_reason_count"),
    )


def rolling_no_show_rate(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Compute each facility's daily no-show rate over a trailing window of ``days`` days.

    Date gaps are filled from the facility's first to its last attended or no-show booking, so
    days without bookings also have a row.
    """
    wh = Warehouse(spark, source)
    daily_counts = (
        dated_bookings(wh)
        .filter(is_attended_or_no_show() & F.col("facility_id").isNotNull())
        .groupBy("facility_id", "scheduled_on")
        .agg(*outcome_counts("attended", "no_shows"))
    )
    facility_window = Window.partitionBy("facility_id")
    next_booked_day = F.lead("scheduled_on").over(
        facility_window.orderBy("scheduled_on")
    )
    date_spine = daily_counts.withColumn(
        "until", F.coalesce(F.date_sub(next_booked_day, 1), "scheduled_on")
    ).withColumn("calendar_date", F.explode(F.sequence("scheduled_on", "until")))
    is_booked_day = F.col("calendar_date") == F.col("scheduled_on")
    window = facility_window.orderBy("calendar_date").rowsBetween(
        1 - days, Window.currentRow
    )
    rolling_sums = [
        F.sum(F.when(is_booked_day, F.col(measure)).otherwise(0))
        .over(window)
        .alias(measure)
        for measure in ("attended", "no_shows")
    ]
    return date_spine.select("facility_id", "calendar_date", *rolling_sums).withColumn(
        "no_show_rate", no_show_rate()
    )


def no_shows_by_weekday_hour(
    spark: SparkSession, source: Source, *, utc_offset_hours: int = -3
) -> DataFrame:
    """Compute the no-show rate per local weekday (1 is Monday) and hour.

    Each time is converted from its recorded UTC offset, which can shift it to a different date.
    """
    wh = Warehouse(spark, source)
    local_seconds = (
        epoch_seconds("scheduled_on", "scheduled_time")
        + utc_offset_hours * SECONDS_PER_HOUR
    )
    per_slot = (
        wh["appointment"]
        .filter(is_attended_or_no_show() & is_valid_time("scheduled_time"))
        .groupBy("scheduled_date_id", "scheduled_time")
        .agg(*outcome_counts("attended", "no_shows"))
    )
    return (
        with_scheduled_date(per_slot, wh)
        .withColumn("local_time", utc_timestamp(local_seconds))
        .groupBy(
            (F.weekday("local_time") + 1).alias("weekday"),
            F.hour("local_time").alias("hour"),
        )
        .agg(*sum_columns("attended", "no_shows"))
        .withColumn("no_show_rate", no_show_rate())
    )


def no_show_streaks(
    spark: SparkSession, source: Source, *, min_length: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive no-shows per patient.

    Only an attended booking ends a streak, regardless of the time between bookings.
    ``still_open`` means that the patient has not attended since.
    """
    wh = Warehouse(spark, source)
    outcomes = (
        dated_bookings(wh)
        .filter(is_attended_or_no_show() & F.col("patient_id").isNotNull())
        .select(
            "patient_id", "scheduled_on", "appointment_id", is_no_show().alias("missed")
        )
    )
    return (
        find_consecutive_runs(outcomes, patient_timeline(wh), "missed")
        .filter(F.col("missed") & (F.col("length") >= min_length))
        .select(
            "patient_id",
            F.col("first.appointment_id").alias("first_appointment_id"),
            F.col("first.scheduled_on").alias("first_on"),
            F.col("last.scheduled_on").alias("last_on"),
            F.col("length").alias("no_shows"),
            (~F.col("followed")).alias("still_open"),
        )
    )


def return_after_no_show(spark: SparkSession, source: Source) -> DataFrame:
    """Match each no-show to the patient's next visit in the same specialty on a later day.

    Bookings are pre-aggregated to one row per patient, specialty and day, so window partition
    size is bounded by the number of calendar days even for skewed patient keys.
    """
    wh = Warehouse(spark, source)
    day_key = ["patient_id", "specialty_id", "scheduled_on"]
    bookings = with_doctor_specialty(
        dated_bookings(wh).filter(is_attended_or_no_show()), wh, "specialty_id"
    )
    per_day = bookings.groupBy(*day_key).agg(
        F.min(F.when(is_attended(), F.col("appointment_id"))).alias("visit_id")
    )
    later_days_window = (
        Window.partitionBy("patient_id", "specialty_id")
        .orderBy(F.desc("scheduled_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    visit = F.when(F.col("visit_id").isNotNull(), F.struct("visit_id", "scheduled_on"))
    next_visits = per_day.select(
        *day_key, F.last(visit, True).over(later_days_window).alias("next")
    )
    return skew_join(bookings.filter(is_no_show()), next_visits, day_key).select(
        "appointment_id",
        "patient_id",
        "specialty_id",
        F.col("scheduled_on").alias("missed_on"),
        F.col("next.visit_id").alias("next_appointment_id"),
        F.datediff("next.scheduled_on", "scheduled_on").alias("days_to_return"),
    )
