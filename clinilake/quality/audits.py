"""Audits for data quality issues that pass schema validation but silently skew the reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions import status
from clinilake.functions.dates import month_start
from clinilake.functions.measures import zero_if_null
from clinilake.operators.frames import union_all
from clinilake.operators.hot_keys import is_top_key
from clinilake.operators.joins import (
    NUM_SALTS,
    broadcast_if_small,
    salted_join,
    skew_join,
)
from clinilake.operators.ranking import with_running_total
from clinilake.operators.sequences import Timeline, with_previous
from clinilake.plans.dimensions import calendar_date
from clinilake.plans.prescriptions import (
    dated_payments,
    dated_prescriptions,
    filter_has_prescription_id,
    aggregate_per_prescription,
    priced_items,
    with_prescribed_date,
)
from clinilake.schema import DATE_COLUMNS
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse


def calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return incomplete, invalid or duplicate calendar rows with their reference counts.

    For a duplicate date, ``first_date_id`` is the canonical row to use instead.
    """
    wh = Warehouse(spark, source)
    reference_counts = (
        union_all(
            wh[table].select(F.explode(F.array(*columns)).alias("date_id"))
            for table, columns in DATE_COLUMNS.items()
        )
        .groupBy("date_id")
        .agg(F.count("*").alias("uses"))
    )
    day = F.col("day_no")
    month = F.col("month_no")
    year = F.col("year_no")
    problem = (
        F.when(day.isNull() | month.isNull() | year.isNull(), "incomplete")
        .when(calendar_date().isNull(), "impossible")
        .when(F.col("lowest_id") < F.col("date_id"), "repeated")
    )
    return (
        wh["calendar"]
        .withColumn(
            "lowest_id", F.min("date_id").over(Window.partitionBy(day, month, year))
        )
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .join(reference_counts, "date_id", "left")
        .select(
            "date_id",
            "problem",
            F.when(F.col("problem") == "repeated", F.col("lowest_id")).alias(
                "first_date_id"
            ),
            zero_if_null("uses").alias("uses"),
        )
    )


def _booking_error_predicates() -> dict[str, Column]:
    def is_dangling_date(role: str) -> Column:
        return F.col(f"{role}_date_id").isNotNull() & F.col(role).isNull()

    known_statuses = [
        value.upper() for value in (status.ATTENDED, status.NO_SHOW, status.CANCELLED)
    ]
    matches_known_status = F.upper(F.trim("status")).isin(known_statuses)
    return {
        "dangling_dates": is_dangling_date("scheduled") | is_dangling_date("attended"),
        "negative_waits": F.col("requested.date") > F.col("scheduled.date"),
        "attended_undated": status.is_attended() & F.col("attended_date_id").isNull(),
        "cancelled_without_reason": status.is_cancelled() & F.col("reason_id").isNull(),
        "missed_statuses": matches_known_status & (status.outcome() == "other"),
    }


def appointment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid bookings per facility; one booking may fail several checks.

    ``missed_statuses`` counts known statuses that the reports miss because of case or padding.
    ``double_entries`` counts duplicates of an earlier booking on every column except the id.
    """
    wh = Warehouse(spark, source)
    attributes = wh["appointment"].drop("appointment_id")
    bookings = attributes.groupBy(*attributes.columns).agg(F.count("*").alias("copies"))
    for role in ("scheduled", "attended", "requested"):
        date_struct = F.struct(calendar_date().alias("date"))
        dates = (
            wh.dimension("calendar")
            .select("date_id", date_struct)
            .toDF(f"{role}_date_id", role)
        )
        bookings = bookings.join(dates, f"{role}_date_id", "left")
    error_counts = [
        F.sum(F.when(has_error, F.col("copies")).otherwise(0)).alias(name)
        for name, has_error in _booking_error_predicates().items()
    ]
    return bookings.groupBy("facility_id").agg(
        F.sum("copies").alias("appointments"),
        *error_counts,
        F.sum(F.col("copies") - 1).alias("double_entries"),
    )


def duplicate_payments(
    spark: SparkSession, source: Source, *, within_days: int = 7
) -> DataFrame:
    """Find repeat payments of the same positive amount for a prescription within ``within_days``."""
    wh = Warehouse(spark, source)
    payments = filter_has_prescription_id(dated_payments(wh)).filter(
        F.col("amount") > 0
    )
    is_hot = wh.is_hot("payment", "prescription_id")
    timeline = Timeline.by_day(
        ["prescription_id", "amount"], "paid_on", "payment_id", is_hot
    )
    return (
        with_previous(payments, timeline)
        .select(
            "payment_id",
            "prescription_id",
            "amount",
            "paid_on",
            F.col("previous.payment_id").alias("previous_payment_id"),
            F.datediff("paid_on", "previous.paid_on").alias("gap_days"),
        )
        .filter(F.col("gap_days") <= within_days)
    )


def price_outliers(
    spark: SparkSession, source: Source, *, factor: int = 3, min_items: int = 5
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below their medication's yearly median.

    Uses the exact lower median, computed from a price histogram. A medication with fewer than
    ``min_items`` items in a year has no outliers.
    """
    wh = Warehouse(spark, source)
    group_cols = ["medication_id", "year"]
    year = F.year("prescribed_on").alias("year")
    histogram = materialize(
        priced_items(wh).groupBy("medication_id", year, "price").count()
    )
    count_before = F.col("before")
    total = F.col("total")
    is_median_bin = (count_before * 2 < total) & (
        (count_before + F.col("count")) * 2 >= total
    )
    medians = (
        with_running_total(
            histogram, group_cols, "price", "count", [F.shiftright("price", 16)]
        )
        .filter(is_median_bin & (total >= min_items))
        .select(*group_cols, F.col("price").alias("median_price"))
    )
    price = F.col("price").cast("bigint")
    median = F.col("median_price").cast("bigint")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    # Outlier prices are rare, so use them to filter the items before repeating the date join.
    outlier_prices = materialize(
        skew_join(histogram, medians, group_cols)
        .withColumn("direction", direction)
        .dropna()
    )
    # Most items of a medication may share one price, so salt the join on (medication_id, price).
    join_key = F.xxhash64("medication_id", "price")
    frequent_prices = histogram.filter(F.col("count") > NUM_SALTS).withColumn(
        "offer", join_key
    )
    candidates = salted_join(
        wh["prescription_item"]
        .dropna()
        .filter(price > 0)
        .withColumn("offer", join_key),
        outlier_prices.select(join_key.alias("offer"), F.struct("*").alias("flag")),
        "offer",
        is_top_key(frequent_prices, "offer", "count"),
        "item_id",
    )
    return (
        with_prescribed_date(candidates, wh)
        .withColumn("year", year)
        .filter(
            "(medication_id, year, price) = (flag.medication_id, flag.year, flag.price)"
        )
        .select("item_id", *group_cols, "price", "flag.median_price", "flag.direction")
    )


def prescription_audit_sample(
    spark: SparkSession, source: Source, *, per_month: int = 20, label: str = "audit"
) -> DataFrame:
    """Draw a reproducible stratified sample of ``per_month`` prescriptions from each month.

    Selects the prescriptions with the lowest SHA-256 of ``<label>:<prescription_id>``. Undated
    prescriptions form their own stratum. ``weight`` is the row's sampling weight in its stratum.
    """
    wh = Warehouse(spark, source)
    # Wrap the month in a struct to make the join null-safe.
    stratum = F.struct(month_start("prescribed_on").alias("month_start")).alias(
        "stratum"
    )
    population = dated_prescriptions(wh, "left").select("prescription_id", stratum)
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sort_key = F.sha2(
        F.concat(F.lit(f"{label}:"), F.col("prescription_id").cast("string")), 256
    )
    # Spark applies this limit in each task before the shuffle, so no stratum is shuffled in full.
    position = F.row_number().over(Window.partitionBy("stratum").orderBy(sort_key))
    sample = materialize(
        population.withColumn("position", position).filter(
            F.col("position") <= per_month
        )
    )
    sample_items = wh["prescription_item"].join(
        broadcast_if_small(sample), "prescription_id", "semi"
    )
    return (
        sample.join(stratum_sizes, "stratum")
        .join(
            aggregate_per_prescription(sample_items, cost=F.sum("price")),
            "prescription_id",
            "left",
        )
        .select(
            "prescription_id",
            "stratum.month_start",
            "stratum_size",
            (F.col("stratum_size") / F.least("stratum_size", F.lit(per_month))).alias(
                "weight"
            ),
            zero_if_null("cost").alias("cost"),
        )
    )
