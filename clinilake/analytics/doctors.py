"""Doctor analytics: productivity, schedules, continuity of care, referrals and no-shows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import SECONDS_PER_DAY, utc_timestamp, year_and_month
from clinilake.functions.measures import zero_if_null, sum_columns
from clinilake.functions.status import (
    is_attended,
    is_cancelled,
    is_attended_or_no_show,
    is_not_cancelled,
    outcome_counts,
)
from clinilake.operators.effects import fit_two_way_effects
from clinilake.operators.graphs import page_rank
from clinilake.operators.joins import skew_join
from clinilake.operators.ranking import with_running_total
from clinilake.plans.bookings import (
    dated_bookings,
    doctor_schedule_entries,
    care_transitions,
    attended_visits,
)
from clinilake.plans.dimensions import with_doctor_specialty
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse


def doctor_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Rank doctors within their specialty and year by visits per day worked; ties share a rank.

    Ranks are derived from a histogram of the rates to avoid sorting a large specialty in one task.
    """
    wh = Warehouse(spark, source)
    partition_cols = ["specialty_id", "year"]
    attended = dated_bookings(wh).filter(is_attended())
    doctor_stats = materialize(
        with_doctor_specialty(attended, wh, "doctor_id", "specialty_id")
        .groupBy("doctor_id", "specialty_id", F.year("scheduled_on").alias("year"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_distinct("scheduled_on").alias("days_worked"),
        )
        .withColumn("visits_per_day", F.col("visits") / F.col("days_worked"))
    )
    histogram = doctor_stats.groupBy(*partition_cols, "visits_per_day").count()
    rate_bucket = F.floor(F.col("visits_per_day") * 100)
    num_higher = F.col("total") - F.col("before") - F.col("count")
    ranks = with_running_total(
        histogram, partition_cols, "visits_per_day", "count", [rate_bucket]
    ).select(
        *partition_cols,
        "visits_per_day",
        (num_higher + 1).cast("int").alias("specialty_rank"),
    )
    ranked = skew_join(doctor_stats, ranks, [*partition_cols, "visits_per_day"])
    return ranked.select(*doctor_stats.columns, "specialty_rank")


def _sum_bookings_within(
    max_gap_seconds: int, booking_count: Column, *partition_cols: str
) -> Column:
    """Sum ``booking_count`` over the partition's slots within ``max_gap_seconds`` of each row.

    Uses the difference of two running sums, because Spark recomputes a sliding window frame for
    every row.
    """
    window = Window.partitionBy(*partition_cols).orderBy("second")

    def running_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return zero_if_null(F.sum(booking_count).over(frame))

    return running_sum(max_gap_seconds) - running_sum(-max_gap_seconds - 1)


def overlapping_bookings(
    spark: SparkSession, source: Source, *, slot_seconds: int = 600
) -> DataFrame:
    """Find bookings that start less than ``slot_seconds`` from another for the same doctor.

    ``collisions`` counts the overlapping bookings, and ``elsewhere`` those at a different known
    facility. Cancelled bookings are excluded. To avoid a pairwise self-join, bookings are counted
    per second and summed in windows partitioned by doctor and day, with slots near a day boundary
    replicated into the adjacent partition.
    """
    wh = Warehouse(spark, source)
    max_gap_seconds = slot_seconds - 1
    slot_key = ["doctor_id", "second", "site"]
    # Wrap facility_id in a struct to make the join key null-safe.
    schedule = doctor_schedule_entries(wh).withColumn("site", F.struct("facility_id"))
    bookings = schedule.filter(is_not_cancelled()).select("appointment_id", *slot_key)

    def epoch_day(offset: int) -> Column:
        return F.floor((F.col("second") + offset) / SECONDS_PER_DAY)

    partition_cols = ["doctor_id", "day"]
    count = F.col("count")
    has_facility = F.col("site.facility_id").isNotNull()
    any_site_count = _sum_bookings_within(
        max_gap_seconds, F.when(has_facility, count), *partition_cols
    )
    same_site_count = _sum_bookings_within(
        max_gap_seconds, count, *partition_cols, "site"
    )
    overlapping_slots = (
        bookings.groupBy(*slot_key)
        .count()
        .withColumn(
            "day",
            F.explode(
                F.sequence(epoch_day(-max_gap_seconds), epoch_day(max_gap_seconds))
            ),
        )
        .withColumn(
            "collisions",
            _sum_bookings_within(max_gap_seconds, count, *partition_cols) - 1,
        )
        .withColumn(
            "elsewhere",
            F.when(has_facility, any_site_count - same_site_count).otherwise(0),
        )
        .filter((F.col("day") == epoch_day(0)) & (F.col("collisions") > 0))
    )
    return skew_join(bookings, overlapping_slots, slot_key).select(
        "appointment_id",
        "doctor_id",
        utc_timestamp(F.col("second")).alias("starts_at"),
        "collisions",
        "elsewhere",
    )


def cancelled_slot_refills(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancelled slots and how many were rebooked, per facility and month.

    A slot is keyed by doctor and start time, and takes its facility and date from the cancelled
    booking with the lowest ID. It is ``refilled`` if it also has a non-cancelled booking, and
    ``used`` if it has an attended one.
    """
    cancelled_id = F.when(is_cancelled(), F.col("appointment_id"))
    cancelled_slots = (
        doctor_schedule_entries(Warehouse(spark, source))
        .groupBy("doctor_id", "second")
        .agg(
            F.min_by("facility_id", cancelled_id).alias("facility_id"),
            F.min_by("scheduled_on", cancelled_id).alias("scheduled_on"),
            *outcome_counts("appointments", "attended", "cancelled"),
        )
        .filter(F.col("cancelled") > 0)
    )
    return (
        cancelled_slots.groupBy("facility_id", *year_and_month("scheduled_on"))
        .agg(
            F.count("*").alias("freed"),
            F.count_if(F.col("appointments") > F.col("cancelled")).alias("refilled"),
            F.count_if(F.col("attended") > 0).alias("used"),
        )
        .withColumn("refill_rate", F.col("refilled") / F.col("freed"))
    )


def continuity_of_care(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean Bice-Boxerman continuity of care index per specialty and year.

    A patient's index is the probability that two of their visits were with the same doctor. It is
    averaged over patients with at least two visits.
    """
    wh = Warehouse(spark, source)
    visit_count = F.col("visits")
    ordered_pairs = visit_count * (visit_count - 1.0)
    returning_patients = (
        with_doctor_specialty(attended_visits(wh), wh, "doctor_id", "specialty_id")
        .groupBy(
            "patient_id",
            "specialty_id",
            F.year("scheduled_on").alias("year"),
            "doctor_id",
        )
        .agg(F.count("*").alias("visits"))
        .groupBy("patient_id", "specialty_id", "year")
        .agg(*sum_columns("visits"), F.sum(ordered_pairs).alias("with_same_doctor"))
        .filter(visit_count > 1)
    )
    return returning_patients.groupBy("specialty_id", "year").agg(
        F.count("*").alias("patients"),
        *sum_columns("visits"),
        F.avg(F.col("with_same_doctor") / ordered_pairs).alias("continuity"),
    )


def doctor_referral_rank(
    spark: SparkSession, source: Source, *, within_days: int = 90, damping: float = 0.85
) -> DataFrame:
    """Compute each doctor's PageRank centrality in the patient handover graph.

    A handover is two consecutive visits by a patient to different doctors. Edges are weighted by
    handover count, and ``score`` sums to 1 across doctors.
    """
    wh = Warehouse(spark, source)
    doctors = with_doctor_specialty(
        attended_visits(wh).select("doctor_specialty_id").distinct(), wh, "doctor_id"
    )
    edges = (
        care_transitions(wh, "doctor_id", within_days)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(doctors.toDF("node"), edges, damping).toDF(
        "doctor_id", "handovers_in", "handovers_out", "score"
    )


def adjusted_doctor_no_shows(
    spark: SparkSession, source: Source, *, penalty: float = 10.0
) -> DataFrame:
    """Estimate each doctor's no-show rate, controlling for patient effects.

    Each attended or no-show booking is modeled as the overall rate plus a patient effect plus a
    doctor effect. ``penalty`` is the regularization strength: it shrinks effects with few
    observations toward zero, equivalent to adding that many average bookings. ``adjusted_rate``
    is the overall rate plus the doctor effect.
    """
    wh = Warehouse(spark, source)
    bookings = wh["appointment"].filter(
        is_attended_or_no_show() & F.col("patient_id").isNotNull()
    )
    doctor_patient_counts = (
        with_doctor_specialty(bookings, wh, "doctor_id")
        .groupBy("doctor_id", "patient_id")
        .agg(*outcome_counts("appointments", "no_shows"))
        .toDF("subject", "control", "trials", "total")
    )
    return fit_two_way_effects(doctor_patient_counts, penalty).toDF(
        "doctor_id", "appointments", "no_shows", "adjusted_rate"
    )
