"""Streaming jobs over incoming appointments. All other tables are read as static snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import epoch_seconds, is_valid_time, utc_timestamp
from clinilake.functions.measures import cumulative_window, sum_columns
from clinilake.functions.status import is_attended, is_cancelled, outcome_counts
from clinilake.plans.bookings import with_scheduled_date
from clinilake.plans.dimensions import (
    with_date,
    with_doctor_specialty,
    with_specialty_name,
)
from clinilake.sources.scratch import resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Warehouse
from clinilake.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_streaming_upsert,
    read_stream,
)


def stream_daily_attendance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily outcome counts per specialty into ``output/daily_attendance``.

    State holds one entry per specialty and day, so it does not grow with booking volume.
    """
    wh = Warehouse(spark, source)
    keys = ["specialty_name", "scheduled_on"]
    scheduled_df = with_scheduled_date(
        read_stream(spark, source, "appointment", trigger), wh
    )
    daily_df = (
        with_specialty_name(scheduled_df, wh).groupBy(*keys).agg(*outcome_counts())
    )
    return run_streaming_upsert(
        daily_df,
        keys,
        f"{resolve_output_folder(spark, output)}/daily_attendance",
        trigger,
    )


def stream_cancellation_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 7,
    min_appointments: int = 10,
    min_percent: int = 30,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each facility's high-cancellation windows into ``output/cancellation_alerts``.

    Windows are ``days`` days long and slide by one day. An alert is retracted if late-arriving
    bookings bring the rate below the threshold. State holds one entry per facility and day, so it
    does not grow with booking volume.
    """
    stream_df = read_stream(spark, source, "appointment", trigger)
    with_facility_df = stream_df.filter(F.col("facility_id").isNotNull())
    window = F.window(
        F.col("scheduled_on").cast("timestamp_ntz"), f"{days} days", "1 day"
    )
    appointments = F.col("appointments")
    cancellations = F.col("cancellations")
    windowed_df = (
        with_scheduled_date(with_facility_df, Warehouse(spark, source))
        .groupBy("facility_id", window)
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(is_cancelled()).alias("cancellations"),
        )
        .select(
            "facility_id",
            F.col("window.start").cast("date").alias("first_day"),
            F.date_sub(F.col("window.end").cast("date"), 1).alias("last_day"),
            appointments,
            cancellations,
            (cancellations / appointments).alias("cancellation_rate"),
        )
    )
    is_high_rate = cancellations * 100 >= appointments * min_percent
    is_alert = is_high_rate & (appointments >= min_appointments)
    folder = f"{resolve_output_folder(spark, output)}/cancellation_alerts"
    return run_streaming_upsert(
        windowed_df, ["facility_id", "first_day"], folder, trigger, keep=is_alert
    )


def stream_doctor_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_gap_seconds: int = 3600,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each doctor's attended visits, splitting on gaps over ``max_gap_seconds``.

    The stream upserts the first visit time, last visit time and visit count of each tumbling
    window of that length into ``output/visit_stretches``. Visits in one window always share a
    session, so sessions are derived from these aggregates on read. A late-arriving visit updates
    a single row, even when it merges two sessions.
    """
    wh = Warehouse(spark, source)
    stream_df = read_stream(spark, source, "appointment", trigger)
    attended_df = stream_df.filter(is_attended() & is_valid_time("attended_time"))
    windowed_df = (
        with_date(attended_df, wh, "attended_date_id", "attended_on")
        .withColumn("second", epoch_seconds("attended_on", "attended_time"))
        .withColumn("stretch", F.floor(F.col("second") / max_gap_seconds))
        .groupBy("doctor_specialty_id", "stretch")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("visits"),
        )
    )
    folder = resolve_output_folder(spark, output)
    run_streaming_upsert(
        windowed_df,
        ["doctor_specialty_id", "stretch"],
        f"{folder}/visit_stretches",
        trigger,
    )
    return read_sessions(spark, source, folder, max_gap_seconds)


def read_sessions(
    spark: SparkSession, source: str, output: str, max_gap_seconds: int = 3600
) -> DataFrame:
    """Return the current sessions of a running or stopped ``stream_doctor_sessions`` job.

    ``max_gap_seconds`` must match the value used by the stream.
    """
    stored_df = Table(spark, f"{output}/visit_stretches").read()
    windowed_df = with_doctor_specialty(
        stored_df, Warehouse(spark, source), "doctor_id"
    )
    visit_aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns("visits"),
    ]
    doctor_window = Window.partitionBy("doctor_id").orderBy("stretch")
    gap_seconds = F.col("first") - F.lag("last").over(doctor_window)
    return (
        windowed_df.groupBy("doctor_id", "stretch")
        .agg(*visit_aggs)
        .withColumn("after_pause", gap_seconds > max_gap_seconds)
        .withColumn(
            "session", F.count_if("after_pause").over(cumulative_window(doctor_window))
        )
        .groupBy("doctor_id", "session")
        .agg(*visit_aggs)
        .select(
            "doctor_id",
            utc_timestamp(F.col("first")).alias("started_at"),
            utc_timestamp(F.col("last")).alias("ended_at"),
            "visits",
        )
    )
