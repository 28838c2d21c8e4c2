"""Medication spend, prices and prescribing patterns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import month_start, year_and_month
from clinilake.functions.measures import (
    group_total,
    zero_if_null,
    cumulative_window,
    sum_columns,
)
from clinilake.operators.frames import latest_per_key
from clinilake.operators.itemsets import find_frequent_itemsets
from clinilake.operators.joins import skew_join
from clinilake.operators.ranking import integer_range_buckets, with_running_total
from clinilake.operators.sequences import Timeline, with_previous
from clinilake.plans.dimensions import join_parent, with_canonical_specialty, with_name
from clinilake.plans.prescriptions import (
    dated_items,
    dated_prescriptions,
    prescription_medications,
    prescription_costs,
    prescription_patients,
    priced_items,
)
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse

# Above this many medications, a patient's longest prescription is probed for specific
# medications instead of being fully expanded, to limit join fan-out.
LONG_PRESCRIPTION = 16


def spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up spend per medication and month to month, quarter, year and grand total.

    ``spend`` uses prices at prescription time and ``current_value`` uses current prices. Each line
    item is counted once, so every level sums to the same totals.
    """
    wh = Warehouse(spark, source)
    monthly = (
        dated_items(wh)
        .groupBy(month_start("prescribed_on").alias("month_start"), "medication_id")
        .agg(F.count("*").alias("items"), F.sum("price").alias("spend"))
        .join(wh.dimension("medication"), "medication_id", "left")
        .select(
            "*",
            *year_and_month("month_start"),
            F.quarter("month_start").alias("quarter"),
        )
        .withColumn("current_value", F.col("items") * F.col("current_price"))
    )
    levels = ["year", "quarter", "month", "medication_id"]
    measures = ["items", "spend", "current_value"]
    grains = F.lit(["medication", "month", "quarter", "year", "total"])
    grain = F.get(grains, F.bit_count(F.grouping_id())).alias("grain")
    return (
        monthly.rollup(*levels)
        .agg(grain, *sum_columns(*measures))
        .select("grain", *levels, *measures)
    )


def top_medications_by_specialty(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` medications by spend for each specialty name.

    A prescription is counted once for each specialty whose bookings reference it.
    """
    wh = Warehouse(spark, source)
    bookings = with_canonical_specialty(wh["appointment"], wh)
    prescription_specialties = bookings.select(
        "prescription_id", "specialty_id"
    ).distinct()
    spend = (
        join_parent(
            wh["prescription_item"], wh, "prescription", prescription_specialties
        )
        .filter(F.col("price").isNotNull())
        .groupBy("specialty_id", "medication_id")
        .agg(F.count("*").alias("items"), F.sum("price").alias("spend"))
    )
    rank_window = Window.partitionBy("specialty_id").orderBy(
        F.desc("spend"), "medication_id"
    )
    top_medications = (
        with_name(spend, wh, "medication")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
    )
    return with_name(top_medications, wh, "specialty", "left").select(
        "specialty_name",
        "position",
        "medication_id",
        "medication_name",
        "items",
        "spend",
    )


def medication_abc_classes(
    spark: SparkSession, source: Source, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes by cumulative share of spend, so purchasing can focus on class A.

    A medication is in class A or B if the medications ranked above it account for less than
    ``a_percent`` or ``b_percent`` of total spend, respectively. Only positive prices are included.
    """
    wh = Warehouse(spark, source)
    spend = (
        wh["prescription_item"]
        .filter(F.col("price") > 0)
        .groupBy("medication_id")
        .agg(F.sum("price").alias("spend"))
    )
    # An unpartitioned window is safe: the medication table does not grow with the line items.
    cumulative_spend = F.sum("spend").over(
        cumulative_window(Window.orderBy(F.desc("spend"), "medication_id"))
    )
    total_spend = group_total("spend")

    def is_prior_share_below(percent: int) -> Column:
        prior_spend = (cumulative_spend - F.col("spend")).cast("decimal(20,0)")
        return prior_spend * 100 < total_spend.cast("decimal(20,0)") * percent

    abc_class = F.when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    medications = (
        wh["medication"].join(spend, "medication_id", "left").fillna(0, "spend")
    )
    return medications.select(
        "medication_id",
        "spend",
        F.try_divide(cumulative_spend, total_spend).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def medication_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a chained monthly Laspeyres price index and real spend at first-month prices.

    Each link values the preceding month's quantities at both months' mean prices, over the
    ``matched`` medications that were prescribed in both months.
    """
    monthly = (
        priced_items(Warehouse(spark, source))
        .groupBy("medication_id", month_start("prescribed_on").alias("month_start"))
        .agg(F.count("*").alias("quantity"), F.sum("price").alias("spend"))
    )
    medication_window = Window.partitionBy("medication_id").orderBy("month_start")
    repriced_spend = F.col("earlier.quantity") * (F.col("spend") / F.col("quantity"))
    by_last_seen = (
        monthly.withColumn(
            "earlier", F.lag(F.struct(*monthly.columns)).over(medication_window)
        )
        .groupBy("month_start", F.col("earlier.month_start").alias("last_seen"))
        .agg(
            *sum_columns("spend"),
            F.count("*").alias("medications"),
            F.sum(repriced_spend).alias("value_now"),
            F.sum("earlier.spend").alias("value_then"),
        )
    )
    month_window = Window.orderBy(F.unix_date("month_start"))
    preceding_month = F.max("month_start").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_matched(measure: str) -> Column:
        return F.sum(F.when(F.col("last_seen") == F.col("preceding"), F.col(measure)))

    return (
        by_last_seen.withColumn("preceding", preceding_month)
        .groupBy("month_start")
        .agg(
            *sum_columns("spend"),
            zero_if_null(sum_matched("medications")).alias("matched"),
            F.coalesce(
                sum_matched("value_now") / sum_matched("value_then"), F.lit(1.0)
            ).alias("factor"),
        )
        .withColumn(
            "price_index",
            100 * F.product("factor").over(cumulative_window(month_window)),
        )
        .withColumn("real_spend", 100.0 * F.col("spend") / F.col("price_index"))
        .drop("factor")
    )


def patient_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of each year's medication spend across patient deciles.

    Decile 1 has the highest spend. Patients with equal spend are interchangeable, so deciles are
    derived from a spend histogram without ranking individual patients.
    """
    wh = Warehouse(spark, source)
    costs = dated_prescriptions(wh).join(prescription_costs(wh), "prescription_id")
    histogram = materialize(
        skew_join(prescription_patients(wh), costs, "prescription_id")
        .groupBy("patient_id", F.year("prescribed_on").alias("year"))
        .agg(F.sum("cost").alias("spend"))
        .filter(F.col("spend") > 0)
        .groupBy("year", "spend")
        .count()
    )
    cumulative_counts = with_running_total(
        histogram, ["year"], "spend", "count", integer_range_buckets("spend")
    )

    def decile_end_rank(decile: Column) -> Column:
        return F.call_function("div", decile * F.col("total") + 9, F.lit(10))

    decile = F.col("decile")
    bin_end_rank = F.col("total") - F.col("before")
    overlap_start = F.greatest(
        bin_end_rank - F.col("count"), decile_end_rank(decile - 1)
    )
    overlap_end = F.least(bin_end_rank, decile_end_rank(decile))
    return (
        cumulative_counts.withColumn(
            "decile", F.explode(F.sequence(F.lit(1), F.lit(10)))
        )
        .withColumn("patients", overlap_end - overlap_start)
        .filter(F.col("patients") > 0)
        .groupBy("year", "decile")
        .agg(
            *sum_columns("patients"),
            F.sum(F.col("patients") * F.col("spend")).alias("spend"),
            F.min("spend").alias("min_spend"),
        )
        .withColumn("spend_share", F.col("spend") / group_total("spend", "year"))
    )


def _refill_candidates(wh: Warehouse) -> DataFrame:
    """Return the (patient, prescription, date, medication) rows that could be part of a refill.

    A long prescription shared by many patients would fan out to patients times medications. To
    limit this, each patient's longest prescription above ``LONG_PRESCRIPTION`` is only probed for
    medications on their other prescriptions, since its remaining medications cannot repeat.
    """
    items = materialize(prescription_medications(wh))
    item_counts = items.groupBy("prescription_id").count()
    prescriptions = item_counts.join(dated_prescriptions(wh), "prescription_id")
    patient_prescriptions = materialize(
        skew_join(prescription_patients(wh), prescriptions, "prescription_id")
    )
    long_prescriptions = patient_prescriptions.filter(
        F.col("count") > LONG_PRESCRIPTION
    )
    longest = latest_per_key(
        long_prescriptions, ["patient_id"], ["count", "prescription_id"]
    )
    expanded_items = (
        patient_prescriptions.filter(F.col("count") <= LONG_PRESCRIPTION)
        .unionByName(
            long_prescriptions.join(longest, ["patient_id", "prescription_id"], "anti")
        )
        .join(items, "prescription_id")
    )
    matched_items = (
        skew_join(
            expanded_items.select("patient_id", "medication_id"), longest, "patient_id"
        )
        .distinct()
        .join(items, ["prescription_id", "medication_id"])
    )
    return materialize(expanded_items.unionByName(matched_items).drop("count"))


def early_refills(
    spark: SparkSession, source: Source, *, within_days: int = 14
) -> DataFrame:
    """Find medications prescribed to the same patient again within ``within_days`` days.

    Duplicate line items and bookings that share a prescription do not count as refills.
    """
    wh = Warehouse(spark, source)
    is_skewed = wh.is_hot("appointment", "patient_id")
    timeline = Timeline.by_day(
        ["patient_id", "medication_id"], "prescribed_on", "prescription_id", is_skewed
    )
    return (
        with_previous(_refill_candidates(wh), timeline)
        .select(
            "patient_id",
            "medication_id",
            "prescription_id",
            "prescribed_on",
            F.col("previous.prescription_id").alias("previous_prescription_id"),
            F.datediff("prescribed_on", "previous.prescribed_on").alias("gap_days"),
        )
        .filter(F.col("gap_days") <= within_days)
    )


def frequent_medication_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_prescriptions: int = 5,
    min_per_thousand: int = 1
) -> DataFrame:
    """Find frequent itemsets of co-prescribed medications and compute their lift.

    An itemset must appear on at least ``min_prescriptions`` prescriptions and on at least
    ``min_per_thousand`` per thousand of all prescriptions. Only frequent itemsets are extended
    with another medication (Apriori pruning).
    """
    pairs = prescription_medications(Warehouse(spark, source))
    basket_items = materialize(pairs.toDF("basket_id", "item"))
    num_baskets = basket_items.select("basket_id").distinct().count()
    min_support_count = max(
        min_prescriptions, (num_baskets * min_per_thousand + 999) // 1000
    )
    itemsets = find_frequent_itemsets(basket_items, min_support_count)
    item_support = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("member"), (F.col("freq") / num_baskets).alias("share")
    )
    medication_ids = F.array_join(F.sort_array("items").cast("array<string>"), ",")
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("member", F.explode("items"))
        .join(item_support, "member")
        .groupBy(
            medication_ids.alias("medication_ids"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("prescriptions"),
        )
        .agg((F.first("freq") / num_baskets / F.product("share")).alias("lift"))
    )
