"""Booking demand analytics: monthly trends and a multidimensional cube."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import month_start
from clinilake.functions.measures import zero_if_null, sum_columns
from clinilake.functions.status import OUTCOME_COUNTS, outcome_counts
from clinilake.operators.frames import estimate_num_tasks, union_all
from clinilake.plans.bookings import dated_bookings, with_scheduled_date
from clinilake.plans.dimensions import (
    canonicalize_keys_by_name,
    with_coverage,
    with_canonical_specialty,
    with_name,
    with_specialty_name,
)
from clinilake.sources.warehouse import Source, Warehouse

# Each task that flags distinct patients buffers its rows in up to four concurrent sorts.
CUBE_BOOKINGS_PER_TASK = 500_000


def demand_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly bookings per specialty name, with prior-month and prior-year comparisons.

    Every named specialty, including those without bookings, has a row for every calendar month
    from the first booking in the warehouse to the last.
    """
    wh = Warehouse(spark, source)
    per_doctor_specialty = dated_bookings(wh).groupBy(
        "doctor_specialty_id", month_start("scheduled_on").alias("month_start")
    )
    named_counts = with_specialty_name(per_doctor_specialty.count(), wh)
    monthly_counts = named_counts.groupBy("specialty_name", "month_start").agg(
        *sum_columns("count")
    )
    global_window = Window.partitionBy()
    map_entry = F.when(
        F.col("month_start").isNotNull(), F.struct("month_start", "count")
    )
    series = (
        union_all([monthly_counts, wh["specialty"].select("specialty_name")])
        .filter(F.col("specialty_name").isNotNull())
        .withColumn("first_month", F.min("month_start").over(global_window))
        .withColumn("last_month", F.max("month_start").over(global_window))
        .groupBy("specialty_name", "first_month", "last_month")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_month"))
    )

    def lag_demand(months_ago: int) -> Column:
        month = F.add_months("month_start", -months_ago)
        return F.when(
            month >= F.col("first_month"),
            zero_if_null(F.try_element_at("by_month", month)),
        )

    month_range = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    return series.withColumn("month_start", F.explode(month_range)).select(
        "specialty_name",
        "month_start",
        lag_demand(0).alias("demand"),
        lag_demand(1).alias("previous_month"),
        lag_demand(12).alias("previous_year"),
        F.try_divide(lag_demand(0) - lag_demand(12), lag_demand(12)).alias(
            "yearly_growth"
        ),
    )


def _distinct_patient_flags(dimensions: list[str]) -> list[Column]:
    """Build a first-occurrence flag for each grouping set of three dimensions.

    Each flag is true on one row per patient and group, so summing it counts distinct patients.
    The list is indexed by grouping ID, the bitmask of excluded dimensions. Every grouping set is
    a prefix of one of the three rotations of ``dimensions``, so three sorts compute all flags.
    """
    flags = {}
    for start in range(3):
        sort_cols = dimensions[start:] + dimensions[:start]
        window = Window.partitionBy("patient_id").orderBy(*sort_cols)
        grouping_id, is_first = 0b111, F.lag("patient_id").over(window).isNull()
        flags[grouping_id] = is_first
        for name in sort_cols:
            grouping_id -= 0b100 >> dimensions.index(name)
            is_first |= ~F.lag(name).over(window).eqNullSafe(F.col(name))
            flags[grouping_id] = is_first
    return [
        flags[grouping_id] & F.col("patient_id").isNotNull()
        for grouping_id in sorted(flags)
    ]


def appointment_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of booking measures over specialty, facility, year and coverage.

    ``rolled_up`` is the grouping ID, with bit values 8, 4, 2 and 1 for the dimensions in that
    order. It distinguishes subtotal rows from null dimension values. ``patients`` is an exact
    distinct count.

    Distinct counts are computed as sums of first-occurrence flags, so the cube expands only the
    finest-grain aggregates into its 16 grouping sets, not the raw bookings. Coverage needs no
    flags because each patient has a single value. The partition count for computing the flags
    scales with the number of bookings, which keeps memory per task bounded.
    """
    wh = Warehouse(spark, source)
    bookings = with_scheduled_date(wh["appointment"], wh, "left")
    bookings = canonicalize_keys_by_name(
        with_canonical_specialty(bookings, wh, "left"), wh, "facility", "left"
    )
    dimensions = ["specialty_id", "facility_id", "year"]
    per_patient = (
        bookings.withColumn("year", F.year("scheduled_on"))
        .groupBy("patient_id", *dimensions)
        .agg(*outcome_counts())
        .repartition(
            estimate_num_tasks(wh["appointment"], CUBE_BOOKINGS_PER_TASK), "patient_id"
        )
    )
    flags = {
        f"first_{n}": flag.cast("int")
        for n, flag in enumerate(_distinct_patient_flags(dimensions))
    }
    cube = (
        with_coverage(per_patient, wh, "left")
        .withColumns(flags)
        .groupBy(*dimensions, "has_coverage")
        .agg(*sum_columns(*OUTCOME_COUNTS, *flags))
        .cube(*dimensions, "has_coverage")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns(*OUTCOME_COUNTS, *flags),
        )
    )
    return with_name(
        with_name(cube, wh, "specialty", "left"), wh, "facility", "left"
    ).select(
        "rolled_up",
        "specialty_name",
        "facility_name",
        "year",
        "has_coverage",
        *OUTCOME_COUNTS,
        F.get(F.array(*flags), F.shiftright("rolled_up", 1)).alias("patients"),
    )
