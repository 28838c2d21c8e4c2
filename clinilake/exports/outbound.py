"""Outbound exports: claims for the payer and activity statistics for public release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.dates import year_and_month
from clinilake.functions.measures import sum_columns
from clinilake.plans.bookings import attended_visits
from clinilake.plans.dimensions import join_parent, with_canonical_specialty, with_name
from clinilake.plans.prescriptions import (
    claim_booking_values,
    dated_prescriptions,
    with_cost_and_paid,
)
from clinilake.sources.handover import export_rows
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse


def export_open_claims(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export one JSON line for every covered prescription that is not fully reimbursed.

    Each document lists all of the prescription's line items. ``output/open_claims`` contains only
    this run's files, and the returned rows are read back from it. Costs are aggregated in a
    separate pass to avoid collecting the line items of settled prescriptions.
    """
    wh = Warehouse(spark, source)
    claimable = claim_booking_values(wh, "patient_id").join(
        dated_prescriptions(wh, "left"), "prescription_id"
    )
    open_claims = with_cost_and_paid(claimable, wh).filter("cost > 0 AND cost > paid")
    claim_lines = F.sort_array(
        F.collect_list(F.struct("item_id", "medication_id", "price"))
    )
    documents = (
        join_parent(wh["prescription_item"], wh, "prescription", open_claims)
        .groupBy(*open_claims.columns)
        .agg(claim_lines.alias("claim_lines"))
    )
    return export_rows(
        documents, resolve_output_folder(spark, output), "open_claims", "json"
    )


def suppressed_activity_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_patients: int = 5
) -> DataFrame:
    """Export patient and visit counts per home locality, specialty and month as CSV.

    Small-cell suppression sets both counts to null before writing for any group with fewer than
    ``min_patients`` patients. ``output/activity`` contains only this run's files, and the returned
    rows are read back from it. Share only that folder: ``output/_history`` retains earlier runs.
    """
    wh = Warehouse(spark, source)
    activity_counts = (
        with_canonical_specialty(attended_visits(wh), wh)
        .groupBy("patient_id", "specialty_id", *year_and_month("scheduled_on"))
        .agg(F.count("*").alias("visits"))
        .join(wh["patient"], "patient_id")
        .groupBy("locality_id", "specialty_id", "year", "month")
        .agg(F.count("*").alias("patients"), *sum_columns("visits"))
    )
    is_suppressed = F.col("patients") < min_patients
    publishable = with_name(activity_counts, wh, "specialty", "left").select(
        "locality_id",
        "specialty_name",
        "year",
        "month",
        *[
            F.when(~is_suppressed, F.col(count_col)).alias(count_col)
            for count_col in ("patients", "visits")
        ],
        is_suppressed.alias("suppressed"),
    )
    return export_rows(
        publishable, resolve_output_folder(spark, output), "activity", "csv"
    )
