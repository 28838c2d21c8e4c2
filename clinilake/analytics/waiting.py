"""Patient wait metrics: booking lead times, waiting list backlog and waiting room delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.functions.dates import epoch_seconds, is_valid_time, year_and_month
from clinilake.functions.measures import cumulative_window, sum_columns
from clinilake.functions.status import is_attended, is_not_cancelled
from clinilake.operators.ranking import day_percentiles
from clinilake.plans.bookings import dated_bookings, with_requested_date
from clinilake.plans.dimensions import (
    with_date,
    with_doctor_specialty,
    with_specialty_name,
)
from clinilake.sources.warehouse import Source, Warehouse


def wait_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of days from request to scheduled date, per specialty and year.

    Negative waits are data entry errors and are excluded.
    """
    wh = Warehouse(spark, source)
    histogram_df = (
        with_specialty_name(with_requested_date(dated_bookings(wh), wh), wh)
        .withColumn("days", F.datediff("scheduled_on", "requested_on"))
        .filter(F.col("days") >= 0)
        .groupBy("specialty_name", F.year("scheduled_on").alias("year"), "days")
        .agg(F.count("*").alias("appointments"))
    )
    return day_percentiles(histogram_df, ["specialty_name", "year"], "appointments")


def waiting_list_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily size and mean age of each specialty's waiting list, omitting empty days.

    A non-cancelled booking is on the list from its request date through the day before its
    scheduled date. It is modelled as one arrival event and one departure event, so the cost of
    processing it does not grow with the length of the wait.
    """
    wh = Warehouse(spark, source)
    bookings_df = with_requested_date(dated_bookings(wh).filter(is_not_cancelled()), wh)
    waits_df = with_doctor_specialty(bookings_df, wh, "specialty_id").filter(
        "requested_on < scheduled_on"
    )

    def build_event(date_col: str, delta: int) -> Column:
        return F.struct(F.col(date_col).alias("day"), F.lit(delta).alias("waiting"))

    daily_deltas_df = (
        waits_df.select(
            "*",
            F.inline(
                F.array(build_event("requested_on", 1), build_event("scheduled_on", -1))
            ),
        )
        .withColumn("request_days", F.col("waiting") * F.unix_date("requested_on"))
        .groupBy("specialty_id", "day")
        .agg(*sum_columns("waiting", "request_days"))
    )
    day_window = Window.partitionBy("specialty_id").orderBy("day")
    backlog_df = daily_deltas_df.withColumns(
        {
            "waiting": F.sum("waiting").over(cumulative_window(day_window)),
            "request_days": F.sum("request_days").over(cumulative_window(day_window)),
            "until": F.date_sub(F.lead("day").over(day_window), 1),
        }
    )
    total_days_waited = F.unix_date("calendar_date") * F.col("waiting") - F.col(
        "request_days"
    )
    return (
        backlog_df.filter(F.col("waiting") > 0)
        .withColumn("calendar_date", F.explode(F.sequence("day", "until")))
        .withColumn("mean_days_waited", total_days_waited / F.col("waiting"))
        .select("specialty_id", "calendar_date", "waiting", "mean_days_waited")
    )


def waiting_room_delay(
    spark: SparkSession, source: Source, *, late_after_seconds: int = 1800
) -> DataFrame:
    """Summarize the delay from scheduled to attended time, per facility and scheduled month.

    Each timestamp uses its own date and UTC offset. Negative and very long delays are included.
    """
    wh = Warehouse(spark, source)
    is_valid_visit = (
        is_attended() & is_valid_time("scheduled_time") & is_valid_time("attended_time")
    )
    visits_df = with_date(
        dated_bookings(wh).filter(is_valid_visit), wh, "attended_date_id", "attended_on"
    )
    scheduled_at = epoch_seconds("scheduled_on", "scheduled_time")
    attended_at = epoch_seconds("attended_on", "attended_time")
    return (
        visits_df.withColumn("delay", attended_at - scheduled_at)
        .groupBy("facility_id", *year_and_month("scheduled_on"))
        .agg(
            F.count("*").alias("visits"),
            (F.avg("delay") / 60).alias("mean_delay_minutes"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_visits"),
            F.count_if(F.col("delay") < 0).alias("early_visits"),
        )
    )
