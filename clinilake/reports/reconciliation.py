"""Reconcile the differing totals of the five spend reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.measures import zero_if_null
from clinilake.plans.dimensions import filter_covered_patients, with_specialty_name
from clinilake.plans.prescriptions import aggregate_per_prescription
from clinilake.sources.warehouse import Source, Warehouse


def _prescription_facts(wh: Warehouse) -> DataFrame:
    """Return the costs, flags and counts that determine how each prescription is reported.

    There is one row per prescription id in the item table, including the null id.
    """
    medications = wh.dimension("medication").select(
        "medication_id", F.lit(True).alias("known")
    )
    dates = wh.dimension("calendar").select("date_id", F.lit(True).alias("is_dated"))
    facts = (
        wh["prescription_item"]
        .join(medications, "medication_id", "left")
        .groupBy("prescription_id")
        .agg(
            F.sum("price").alias("cost"),
            F.sum(F.when(F.col("known"), F.col("price"))).alias("known_cost"),
        )
    )
    for attributes in (
        wh["prescription"]
        .join(dates, "date_id", "left")
        .withColumn("is_stored", F.lit(True)),
        aggregate_per_prescription(
            filter_covered_patients(wh["appointment"], wh), covered=F.count("*")
        ),
        aggregate_per_prescription(
            with_specialty_name(wh["appointment"], wh), in_specialty=F.count("*")
        ),
        aggregate_per_prescription(wh["payment"], payments=F.count("*")),
    ):
        facts = facts.join(attributes, "prescription_id", "left")
    return facts


def _totals(report_name: str, cost_col: str, multiplier: Column) -> Column:
    """Build the totals for a report that counts each prescription's cost ``multiplier`` times."""
    item_total = zero_if_null(F.sum("cost"))
    included_total = zero_if_null(F.sum(F.when(multiplier > 0, F.col(cost_col))))
    reported_total = zero_if_null(F.sum(F.col(cost_col) * multiplier))
    return F.struct(
        F.lit(report_name).alias("report_name"),
        item_total.alias("item_total"),
        (item_total - included_total).alias("omitted"),
        (reported_total - included_total).alias("counted_again"),
        reported_total.alias("reported_total"),
    )


def spend_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the omitted and double-counted amounts for each spend report.

    ``reported_total`` is ``item_total`` minus ``omitted`` plus ``counted_again``, and equals the
    sum of the report's own spend or cost column.
    """
    is_dated = F.col("is_dated")
    is_stored = F.col("is_stored")
    payment_multiplier = F.coalesce("payments", F.lit(1))
    totals = F.array(
        _totals("covered_patient_spend", "cost", F.when(is_dated, F.col("covered"))),
        _totals("prescribing_by_specialty", "cost", F.col("in_specialty")),
        _totals("specialty_spend_ytd", "cost", F.when(is_dated, F.col("in_specialty"))),
        _totals("reimbursement_delay", "cost", F.when(is_dated, payment_multiplier)),
        _totals(
            "monthly_cost_recovery", "known_cost", F.when(is_stored, payment_multiplier)
        ),
    )
    facts = _prescription_facts(Warehouse(spark, source))
    return facts.agg(totals.alias("totals")).select(F.inline("totals"))
