"""Write all thirteen standard reports in one restartable job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.frames import null_cells, union_all
from clinilake.reports import appointments, spending
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        appointments.no_shows_by_specialty,
        appointments.monthly_demand,
        appointments.covered_appointments,
        appointments.attendance_by_wait,
        appointments.specialty_workload,
        spending.covered_patient_spend,
        spending.prescribing_by_specialty,
        spending.reimbursement_delay,
        spending.monthly_cost_recovery,
        spending.specialty_spend_ytd,
        appointments.cancellations_by_reason,
        appointments.cancellations_by_month,
        appointments.attendance_by_facility,
    )
}


def publish_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each standard report to ``output/<report>`` and return its row and null cell counts.

    Counts are read back from the written output. Reports already published for the same input are
    skipped. If one report fails, the others still complete and remain readable, then the job fails.
    """
    folder = resolve_output_folder(spark, output)
    wh = Warehouse(spark, source).verify()
    fingerprint = wh.fingerprint()

    def publish(name: str) -> DataFrame:
        report = STANDARD_REPORTS[name](spark, wh)
        published = Table(spark, f"{folder}/{name}").replace(report, fingerprint).read()
        return published.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            null_cells(published).alias("null_cells"),
        )

    return union_all(run_concurrently(spark, STANDARD_REPORTS, publish).values())
