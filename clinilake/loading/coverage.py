"""Track coverage history, which the patient table's single flag does not capture."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import year_and_month
from clinilake.functions.measures import cumulative_window, sum_columns
from clinilake.operators.frames import latest_per_key, union_all
from clinilake.operators.hot_keys import is_hot_key
from clinilake.operators.sequences import Timeline, find_consecutive_runs, with_position
from clinilake.plans.bookings import attended_visits
from clinilake.plans.dimensions import with_coverage
from clinilake.plans.messages import CHANGE_ORDER, UPSERT_KINDS, keyed_changes
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse


def _effective_dated_patient_changes(wh: Warehouse) -> DataFrame:
    """Return the patient upserts that have an effective timestamp."""
    changes = keyed_changes(wh["intake"], "patient", UPSERT_KINDS)
    dated = changes.filter(F.col("changed_at").isNotNull())
    return dated.select("patient_id", *CHANGE_ORDER, "has_coverage")


def patient_coverage_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each patient's coverage periods (SCD Type 2) to ``output/coverage_history``.

    The stored row is the first version and has a null ``valid_from``. ``valid_to`` is exclusive,
    and null for the current period. For changes with the same timestamp, the last one sent wins.
    """
    wh = Warehouse(spark, source)
    deduplicated = latest_per_key(
        _effective_dated_patient_changes(wh),
        ["patient_id", "changed_at"],
        ["message_id"],
    )
    changes = materialize(deduplicated)
    versions = union_all([changes, wh["patient"].select("patient_id", "has_coverage")])
    timeline = Timeline.by_instant(
        ["patient_id"], "changed_at", is_hot_key(changes, "patient_id")
    )
    periods = materialize(
        find_consecutive_runs(versions, timeline, "has_coverage").select(
            "patient_id", "has_coverage", "first.*"
        )
    )
    starts = with_position(periods, timeline, "period_no").select(
        "patient_id",
        F.col("period_no").cast("int"),
        "has_coverage",
        F.col("changed_at").alias("valid_from"),
    )
    ends = starts.filter(F.col("period_no") > 1).select(
        "patient_id",
        (F.col("period_no") - 1).alias("period_no"),
        F.col("valid_from").alias("valid_to"),
    )
    history = starts.join(ends, ["patient_id", "period_no"], "left")
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/coverage_history")
        .replace(history)
        .read()
    )


def covered_visits_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly visits by the patient's coverage as of the visit date.

    ``gained`` visits are claimable although the stored flag says otherwise, and ``lost`` ones the
    reverse. Visits and changes are aggregated to one row per patient and day, and the latest
    change is then forward-filled, which avoids joining visits to changes.
    """
    wh = Warehouse(spark, source)
    events = [
        attended_visits(wh).select("patient_id", F.col("scheduled_on").alias("day")),
        _effective_dated_patient_changes(wh).withColumn(
            "day", F.col("changed_at").cast("date")
        ),
    ]
    is_visit = F.col("message_id").isNull()
    change = F.when(~is_visit, F.struct(*CHANGE_ORDER, "has_coverage"))
    patient_days = (
        union_all(events)
        .groupBy("patient_id", "day")
        .agg(F.count_if(is_visit).alias("visits"), F.max(change).alias("notice"))
    )
    running_window = cumulative_window(Window.partitionBy("patient_id").orderBy("day"))
    stored_flag = F.col("has_coverage").eqNullSafe(True)
    is_covered = F.when(F.col("notice").isNull(), stored_flag).otherwise(
        F.col("notice.has_coverage").eqNullSafe(True)
    )
    conditions = {
        "covered": is_covered,
        "gained": is_covered & ~stored_flag,
        "lost": stored_flag & ~is_covered,
    }
    return (
        with_coverage(patient_days, wh)
        .withColumn("notice", F.last("notice", ignorenulls=True).over(running_window))
        .filter(F.col("visits") > 0)
        .withColumns(
            {
                name: F.col("visits") * condition.cast("int")
                for name, condition in conditions.items()
            }
        )
        .groupBy(*year_and_month("day"))
        .agg(*sum_columns("visits", *conditions))
    )
