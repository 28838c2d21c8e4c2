"""Patient analytics: turnover, care episodes, retention, patient flows and utilization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import month_start, calendar_months_between
from clinilake.functions.measures import (
    group_total,
    zero_if_null,
    cumulative_window,
    sum_columns,
)
from clinilake.functions.status import is_attended
from clinilake.operators.frames import union_all
from clinilake.operators.joins import skew_join
from clinilake.plans.bookings import care_transitions, attended_visits
from clinilake.plans.dimensions import age_band, with_birth_date, with_coverage
from clinilake.plans.prescriptions import filter_has_prescription_id, prescription_costs
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse


def facility_patient_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct, covered, retained, gained and churned patients per facility and year.

    Retained patients (``kept``) also visited the facility in the previous year. Churned patients
    (``lost``) visited in the previous year but not in the current one.
    """
    wh = Warehouse(spark, source)
    active_patients = (
        attended_visits(wh)
        .filter(F.col("facility_id").isNotNull())
        .select("patient_id", "facility_id", F.year("scheduled_on").alias("year"))
        .distinct()
    )
    patient_window = Window.partitionBy("patient_id", "facility_id").orderBy("year")
    yearly_counts = (
        with_coverage(active_patients, wh, "left")
        .withColumn("is_kept", F.lag("year").over(patient_window) == F.col("year") - 1)
        .groupBy("facility_id", "year")
        .agg(
            F.count("*").alias("patients"),
            F.count_if("has_coverage").alias("covered"),
            F.count_if("is_kept").alias("kept"),
        )
    )
    prior_year_window = (
        Window.partitionBy("facility_id").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_counts.withColumns(
        {
            "gained": F.col("patients") - F.col("kept"),
            "lost": zero_if_null(F.sum("patients").over(prior_year_window))
            - F.col("kept"),
        }
    )


def care_episodes(
    spark: SparkSession, source: Source, *, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's visits into episodes of care, with their medication cost.

    A gap of more than ``max_gap_days`` starts a new episode. A prescription is counted once per
    episode. Visits are pre-aggregated to one row per patient and day before windowing.
    """
    wh = Warehouse(spark, source)
    day_key = ["patient_id", "scheduled_on"]
    episode_key = ["patient_id", "episode_no"]
    patient_window = Window.partitionBy("patient_id").orderBy("scheduled_on")
    gap_days = F.datediff("scheduled_on", F.lag("scheduled_on").over(patient_window))
    visit_counts = materialize(
        attended_visits(wh)
        .groupBy(*day_key, "prescription_id")
        .agg(F.count("*").alias("visits"))
    )
    episode_days = materialize(
        visit_counts.groupBy(*day_key)
        .agg(*sum_columns("visits"))
        .withColumn("starts", F.coalesce(gap_days > max_gap_days, F.lit(True)))
        .withColumn(
            "episode_no",
            F.count_if("starts").over(cumulative_window(patient_window)).cast("int"),
        )
    )
    daily_prescriptions = filter_has_prescription_id(visit_counts).drop("visits")
    episode_prescriptions = (
        skew_join(daily_prescriptions, episode_days, day_key)
        .select(*episode_key, "prescription_id")
        .distinct()
    )
    costs = skew_join(episode_prescriptions, prescription_costs(wh), "prescription_id")
    return (
        union_all([episode_days, costs])
        .groupBy(*episode_key)
        .agg(
            F.min("scheduled_on").alias("first_on"),
            F.max("scheduled_on").alias("last_on"),
            *sum_columns("visits", "cost"),
        )
        .fillna(0, "cost")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first visit."""
    wh = Warehouse(spark, source)
    active_months = (
        attended_visits(wh)
        .select("patient_id", month_start("scheduled_on").alias("month"))
        .distinct()
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_size", F.first("active_patients").over(cohort_window))
        .withColumn("retention", F.col("active_patients") / F.col("cohort_size"))
    )


def specialty_transitions(
    spark: SparkSession, source: Source, *, within_days: int = 90
) -> DataFrame:
    """Aggregate patient transitions between specialties across consecutive visits."""
    transitions = care_transitions(
        Warehouse(spark, source), "specialty_id", within_days
    )
    return (
        transitions.withColumnsRenamed(
            {"source": "from_specialty_id", "target": "to_specialty_id"}
        )
        .groupBy("from_specialty_id", "to_specialty_id")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg("gap_days").alias("mean_gap_days"),
        )
        .withColumn(
            "share",
            F.col("transitions") / group_total("transitions", "from_specialty_id"),
        )
    )


def locality_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count attended bookings by the patient's home locality and the facility's locality."""
    wh = Warehouse(spark, source)
    facilities = wh.dimension("facility").withColumnRenamed(
        "locality_id", "care_locality_id"
    )
    patients = wh["patient"].withColumnRenamed("locality_id", "home_locality_id")
    per_patient = (
        wh["appointment"]
        .filter(is_attended())
        .join(facilities, "facility_id")
        .groupBy("patient_id", "care_locality_id")
        .agg(F.count("*").alias("visits"))
    )
    return (
        per_patient.join(patients, "patient_id")
        .groupBy("home_locality_id", "care_locality_id")
        .agg(*sum_columns("visits"), F.count("*").alias("patients"))
        .withColumn(
            "share_of_home", F.col("visits") / group_total("visits", "home_locality_id")
        )
        .withColumn(
            "share_of_care", F.col("visits") / group_total("visits", "care_locality_id")
        )
    )


def utilization_by_age(
    spark: SparkSession, source: Source, *, year: int = 2024
) -> DataFrame:
    """Count visits in ``year`` per age band and coverage, including patients with no visits."""
    wh = Warehouse(spark, source)
    per_patient = (
        attended_visits(wh)
        .filter(F.year("scheduled_on") == year)
        .groupBy("patient_id")
        .agg(F.count("*").alias("visits"))
    )
    return (
        with_birth_date(wh["patient"], wh, "left")
        .join(per_patient, "patient_id", "left")
        .groupBy(age_band(year - F.year("born_on")).alias("age_band"), "has_coverage")
        .agg(
            F.count("*").alias("patients"),
            F.count("visits").alias("patients_seen"),
            zero_if_null(F.sum("visits")).alias("visits"),
        )
        .withColumn("visits_per_patient", F.col("visits") / F.col("patients"))
    )
