"""Approximate distinct patient counts per facility, using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import year_and_month
from clinilake.functions.measures import sum_columns
from clinilake.functions.status import is_attended
from clinilake.operators.joins import broadcast_if_small
from clinilake.plans.bookings import attended_visits
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse

# HyperLogLog with 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _patient_sketch() -> Column:
    return F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("sketch")


def approx_distinct_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct patients per facility-month, facility-year, facility and overall.

    One sketch per facility and month is written to ``output/patient_sketches``, and every rollup
    level is computed from those sketches alone.
    """
    monthly_sketches = (
        attended_visits(Warehouse(spark, source))
        .filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id", *year_and_month("scheduled_on"))
        .agg(F.count("*").alias("visits"), _patient_sketch())
    )
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, output)}/patient_sketches"
    ).replace(monthly_sketches)
    return roll_up_patient_sketches(sketch_table.read())


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches, or any subset of them, to month, year, facility and total."""
    levels = ["facility_id", "year", "month"]
    grain = F.get(
        F.lit(["month", "year", "facility", "total"]), F.bit_count(F.grouping_id())
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.rollup(*levels)
        .agg(grain.alias("grain"), *sum_columns("visits"), estimate.alias("estimate"))
        .select(
            "grain", *levels, "visits", F.least("estimate", "visits").alias("patients")
        )
    )


def approx_facility_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the patient union and intersection for each pair of facilities.

    Each facility is first aggregated to one sketch, so the self-join reads no patient-level rows.
    The left side is repartitioned to parallelize the join against facilities with higher IDs.
    """
    appointments = Warehouse(spark, source)["appointment"]
    facility_sketches = materialize(
        appointments.filter(is_attended())
        .dropna(subset=["facility_id", "patient_id"])
        .groupBy("facility_id")
        .agg(_patient_sketch())
        .withColumn("patients", F.hll_sketch_estimate("sketch"))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = facility_sketches.repartition(num_partitions, "facility_id").alias("a")
    right = broadcast_if_small(facility_sketches).alias("b")
    count_a = F.col("a.patients")
    count_b = F.col("b.patients")
    union_estimate = F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
    return (
        left.join(right, F.col("a.facility_id") < F.col("b.facility_id"))
        .withColumn(
            "either_patients",
            F.least(F.greatest(union_estimate, count_a, count_b), count_a + count_b),
        )
        .select(
            F.col("a.facility_id").alias("facility_id_a"),
            F.col("b.facility_id").alias("facility_id_b"),
            "either_patients",
            (count_a + count_b - F.col("either_patients")).alias("shared_patients"),
        )
    )
