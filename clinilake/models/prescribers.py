"""Detect doctors whose prescribing is an outlier relative to their peers.

A doctor is compared with the other doctors of the same specialty, for patients of the same age
band and coverage (indirect standardization). The doctor's own prescriptions are excluded from
every peer statistic, so a high-volume prescriber cannot bias their own baseline.
If the peers have too few such patients, the comparison falls back to the whole specialty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.measures import group_total, zero_if_null, sum_columns
from clinilake.operators.frames import union_all
from clinilake.operators.joins import broadcast_if_small, skew_join
from clinilake.plans.dimensions import (
    AGE_BANDS,
    age_band,
    join_parent,
    with_birth_date,
    with_doctor_specialty,
)
from clinilake.plans.prescriptions import (
    dated_prescriptions,
    aggregate_per_prescription,
)
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse

_PRESCRIBER_KEYS = ["doctor_id", "specialty_id"]
_ALL_CASE_GROUPS = -1
# A stratum with fewer peer prescriptions than this falls back to the next coarser one.
_MIN_PEER_PRESCRIPTIONS = 5
# Variance floor, so that cost differences within about 10% are not significant even among uniform peers.
_MIN_LOG_COST_VARIANCE = 0.01


def _case_mix_group(age: Column) -> Column:
    """Encode age band and coverage, including unknown values, as a non-negative group ID."""
    band_index = F.array_position(F.lit(list(AGE_BANDS)), age_band(age)).cast("int")
    return band_index * 3 + F.coalesce(F.col("has_coverage").cast("int"), F.lit(2))


def _attributed_prescriptions(wh: Warehouse) -> DataFrame:
    """Attribute each dated prescription to the doctor and case-mix group of its first booking."""
    bookings_df = with_doctor_specialty(wh["appointment"], wh, *_PRESCRIBER_KEYS)
    first_booking_aggs = {
        name: F.min_by(name, "appointment_id")
        for name in (*_PRESCRIBER_KEYS, "patient_id")
    }
    age = F.year("prescribed_on") - F.year("born_on")
    return (
        aggregate_per_prescription(
            bookings_df, appointment_id=F.min("appointment_id"), **first_booking_aggs
        )
        .join(dated_prescriptions(wh), "prescription_id")
        .transform(
            join_parent,
            wh,
            "patient",
            with_birth_date(wh["patient"], wh, "left"),
            "left",
        )
        .select(
            "prescription_id",
            *_PRESCRIBER_KEYS,
            F.year("prescribed_on").alias("year"),
            _case_mix_group(age).alias("case"),
        )
    )


def _with_peer_stats(
    own: DataFrame, strata: list[list[str]], *measures: str
) -> DataFrame:
    """Add ``peer``: the other doctors' summed ``measures`` in the finest stratum with enough data.

    The first measure must be a prescription count. ``peer.level`` is the stratum's index in
    ``strata``, and ``peer.own`` is the doctor's own count in that stratum. ``peer`` is null only if
    there are no peers at all.
    """
    own = joined_df = materialize(own)
    candidates = []
    for level, stratum in enumerate(strata):
        totals_df = own.groupBy(*stratum).agg(
            F.struct(*sum_columns(*measures)).alias(f"all_{level}")
        )
        own_totals = [
            group_total(name, "doctor_id", *stratum).alias(name) for name in measures
        ]
        joined_df = skew_join(joined_df, materialize(totals_df), stratum)
        peer_totals = [
            (F.col(f"all_{level}.{name}") - zero_if_null(own_total)).alias(name)
            for name, own_total in zip(measures, own_totals)
        ]
        min_count = _MIN_PEER_PRESCRIPTIONS if level < len(strata) - 1 else 1
        peer_stats = F.struct(
            F.lit(level).alias("level"), own_totals[0].alias("own"), *peer_totals
        )
        candidates.append(F.when(peer_totals[0] >= min_count, peer_stats))
    return joined_df.select(*own.columns, F.coalesce(*candidates).alias("peer"))


def _compute_cost_scores(prescriptions_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Score each doctor's log costs against peers, stratified by year to control for inflation."""
    costs_df = aggregate_per_prescription(
        items_df.filter(F.col("price") > 0), cost=F.log(F.sum("price"))
    )
    doctor_stats_df = (
        prescriptions_df.join(costs_df, "prescription_id", "left")
        .groupBy(*_PRESCRIBER_KEYS, "case", "year")
        .agg(
            F.count("*").alias("prescriptions"),
            F.count("cost").alias("n"),
            F.sum("cost").alias("sum"),
            F.sum(F.col("cost") ** 2).alias("squares"),
        )
    )
    n, peer_n = F.col("n"), F.col("peer.n")
    peer_mean = F.col("peer.sum") / peer_n
    peer_variance = F.try_divide(
        F.col("peer.squares") - peer_n * peer_mean**2, peer_n - 1
    )
    # Variance is undefined for a single peer prescription, so assume 1 (a factor of e in cost).
    floored_variance = F.greatest(
        F.coalesce(peer_variance, F.lit(1.0)), F.lit(_MIN_LOG_COST_VARIANCE)
    )
    excess_variance = floored_variance * n * (1 + F.col("peer.own") / peer_n)
    excess_log_cost = F.sum(F.col("sum") - n * peer_mean)
    compared_count = zero_if_null(F.sum(F.when(peer_n.isNotNull(), n)))
    strata = [
        ["specialty_id", "year", "case"],
        ["specialty_id", "year"],
        ["specialty_id"],
    ]
    return (
        _with_peer_stats(doctor_stats_df, strata, "n", "sum", "squares")
        .groupBy(*_PRESCRIBER_KEYS)
        .agg(
            *sum_columns("prescriptions"),
            compared_count.alias("compared"),
            F.exp(F.try_divide(excess_log_cost, compared_count)).alias("cost_ratio"),
            F.try_divide(excess_log_cost, F.sqrt(F.sum(excess_variance))).alias(
                "cost_score"
            ),
        )
    )


def _usage_by_case_group(
    usage_df: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Map each case-mix group, plus the overall total, to its uses per ``group_keys`` and medication."""
    per_case_map = F.map_from_entries(F.collect_list(F.struct("case", "uses")))
    total_map = F.create_map(F.lit(_ALL_CASE_GROUPS), F.sum("uses"))
    return usage_df.groupBy(*group_keys, "medication_id").agg(
        F.map_concat(total_map, per_case_map).alias(output_col)
    )


def _observed_and_expected_usage(
    prescriptions_df: DataFrame, medications_df: DataFrame
) -> DataFrame:
    """Return the observed and peer-expected counts for each medication a doctor prescribed.

    ``size`` is the ratio of the doctor's prescription count to the peers'. The case-mix groups, at
    most fifteen, are summed within a row, which avoids a join fan-out of medications by group.
    """
    usage_df = materialize(
        medications_df.join(prescriptions_df, "prescription_id")
        .groupBy(*_PRESCRIBER_KEYS, "case", "medication_id")
        .agg(F.count("*").alias("uses"))
    )
    stratum = ["specialty_id", "case"]
    comparison_group = F.when(F.col("peer.level") == 0, F.col("case")).otherwise(
        _ALL_CASE_GROUPS
    )
    volumes_df = materialize(
        prescriptions_df.groupBy(*_PRESCRIBER_KEYS, "case")
        .count()
        .transform(_with_peer_stats, [stratum, ["specialty_id"]], "count")
        .dropna(subset="peer")
        .groupBy(
            *_PRESCRIBER_KEYS,
            comparison_group.alias("case"),
            F.col("peer.count").alias("peer_count"),
        )
        .agg(*sum_columns("count"))
        .groupBy(*_PRESCRIBER_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("case", "count", "peer_count"))).alias(
                "cases"
            ),
            (F.sum("count") / F.sum("peer_count")).alias("size"),
        )
    )
    stratum_usage_df = usage_df.groupBy(*stratum, "medication_id").agg(
        *sum_columns("uses")
    )
    specialty_usage_df = materialize(
        _usage_by_case_group(stratum_usage_df, ["specialty_id"], "all_uses")
    )
    all_uses = F.col("all_uses")
    own_uses = F.col("own_uses")

    def add_expected_uses(acc: Column, volume: Column) -> Column:
        peer_uses = zero_if_null(all_uses[volume["case"]]) - zero_if_null(
            own_uses[volume["case"]]
        )
        return acc + peer_uses * volume["count"] / volume["peer_count"]

    # Add-one smoothing on peer usage keeps the score finite for a medication no peer prescribed.
    expected = F.aggregate("cases", F.lit(0.0), add_expected_uses) + F.col("size")
    return (
        _usage_by_case_group(
            usage_df.repartition(*_PRESCRIBER_KEYS), _PRESCRIBER_KEYS, "own_uses"
        )
        .join(volumes_df, _PRESCRIBER_KEYS)
        .join(broadcast_if_small(specialty_usage_df), ["specialty_id", "medication_id"])
        .withColumns({"observed": own_uses[_ALL_CASE_GROUPS], "expected": expected})
        .select(*_PRESCRIBER_KEYS, "medication_id", "observed", "expected", "size")
    )


def _compute_medication_mix_scores(usage_df: DataFrame) -> DataFrame:
    """Find and score each doctor's most overprescribed medication by Poisson deviance."""
    observed = F.col("observed")
    expected = F.col("expected")
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    deviance = (2 * log_likelihood_ratio / (1 + F.col("size"))).alias("deviance")
    candidate = F.struct(deviance, "medication_id", observed, expected)
    top_medication = F.max(F.when(observed > expected, candidate))
    # Correct for multiple comparisons: the largest of m deviances is about 2 ln m by chance alone.
    adjusted_deviance = top_medication["deviance"] - 2 * F.log(F.count("*"))
    return usage_df.groupBy(*_PRESCRIBER_KEYS).agg(
        top_medication["medication_id"].alias("top_medication_id"),
        top_medication["observed"].alias("top_observed"),
        top_medication["expected"].alias("top_expected"),
        F.sqrt(F.greatest(adjusted_deviance, F.lit(0.0))).alias("mix_score"),
    )


def unusual_prescribers(
    spark: SparkSession,
    source: Source,
    *,
    audit_above: float = 4.0,
    pharmacy_lines: bool = False,
) -> DataFrame:
    """Score each doctor and specialty for unusual cost and medication mix, to prioritize audits.

    ``cost_ratio`` is the ratio of the doctor's geometric mean prescription cost to that of peers
    with similar patients, and ``cost_score`` is that difference in standard errors.
    ``top_medication_id`` is their most overprescribed medication: it appears on ``top_observed``
    prescriptions against ``top_expected`` at peer rates, and ``mix_score`` is that excess in
    standard errors. ``score`` combines the two. A high score warrants review but is not proof of
    wrongdoing; a doctor without peers scores 0. ``compared`` counts the prescriptions that have both
    a cost and a peer. With ``pharmacy_lines``, line items from ``pharmacy_item`` are included.
    """
    wh = Warehouse(spark, source)
    items_df = wh["prescription_item"]
    if pharmacy_lines:
        items_df = union_all([items_df, wh["pharmacy_item"]])
    medications_df = (
        items_df.select("prescription_id", "medication_id").dropna().distinct()
    )
    prescriptions_df = materialize(_attributed_prescriptions(wh))
    usage_df = _observed_and_expected_usage(prescriptions_df, medications_df)
    return (
        _compute_cost_scores(prescriptions_df, items_df)
        .join(_compute_medication_mix_scores(usage_df), _PRESCRIBER_KEYS, "left")
        .withColumn(
            "score", F.hypot(zero_if_null("cost_score"), zero_if_null("mix_score"))
        )
        .withColumn("audit", F.col("score") > audit_above)
    )
