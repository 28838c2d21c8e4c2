"""Top-down forecast of weekly bookings per facility and specialty.

A single facility and specialty has too few bookings to estimate seasonality. The model therefore
forecasts the network-wide weekly total and allocates it by each pair's recent share.
"""

import datetime
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.measures import zero_if_null
from clinilake.plans.bookings import dated_bookings
from clinilake.plans.dimensions import with_doctor_specialty
from clinilake.sources.scratch import materialize
from clinilake.sources.warehouse import Source, Warehouse

WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 12
SEASON_YEARS = 3
SHARE_HALF_LIFE_WEEKS = 39


def forecast_network_demand(
    weekly_totals: Mapping[int, int], weeks: int
) -> list[float]:
    """Forecast the totals for weeks 0, 1, ... from the historical totals for weeks -1, -2, ...

    The recent level is multiplied by a seasonal index: the five-week moving average for the same
    week in prior years, relative to the level before each year's forecast origin. Without a full
    prior year the forecast is flat.
    """

    def window_mean(start: int, stop: int) -> float:
        return fmean(weekly_totals.get(week, 0) for week in range(start, stop))

    def baseline_level(origin: int) -> float:
        return window_mean(origin - LEVEL_WEEKS, origin)

    def seasonal_index(week: int) -> float:
        origins = [-WEEKS_PER_YEAR * years for years in range(1, SEASON_YEARS + 1)]
        valid_origins = [
            o for o in origins if o - LEVEL_WEEKS >= first_week and o + week + 3 <= 0
        ]
        baseline_sum = sum(baseline_level(origin) for origin in valid_origins)
        seasonal_sum = sum(
            window_mean(origin + week - 2, origin + week + 3)
            for origin in valid_origins
        )
        return seasonal_sum / baseline_sum if baseline_sum else 1.0

    first_week = min(weekly_totals, default=0)
    return [baseline_level(0) * seasonal_index(week) for week in range(weeks)]


def demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_monday: datetime.date = datetime.date(2024, 10, 7),
    weeks: int = 12,
) -> DataFrame:
    """Forecast ``weeks`` weeks from ``first_monday``, using only bookings scheduled before it.

    ``actual`` is the warehouse's booking count for each of those weeks, for evaluating the forecast.
    """
    wh = Warehouse(spark, source)
    group_keys = ["facility_id", "specialty_id"]
    week = F.col("week")
    week_offset = F.floor(F.datediff("scheduled_on", F.lit(first_monday)) / 7).cast(
        "int"
    )
    weekly_df = materialize(
        with_doctor_specialty(dated_bookings(wh), wh, "specialty_id")
        .filter(F.col("facility_id").isNotNull())
        .groupBy(*group_keys, week_offset.alias("week"))
        .count()
    )
    history_df = weekly_df.filter(week < 0)
    # Safe to collect: one row per calendar week, regardless of the number of bookings.
    weekly_totals = dict(history_df.groupBy("week").sum("count").collect())
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_WEEKS)
    total_weight = (
        sum(total * decay**-offset for offset, total in weekly_totals.items()) or 1.0
    )
    network_forecast = F.lit(forecast_network_demand(weekly_totals, weeks))
    return (
        history_df.groupBy(*group_keys)
        .agg(
            (F.sum(F.col("count") * F.pow(decay, -week)) / total_weight).alias("share")
        )
        .select("*", F.posexplode(network_forecast).alias("week", "network"))
        .join(weekly_df.filter(week >= 0), [*group_keys, "week"], "left")
        .select(
            *group_keys,
            F.date_add(F.lit(first_monday), week * 7).alias("week_start"),
            zero_if_null("count").alias("actual"),
            (F.col("share") * F.col("network")).alias("forecast"),
        )
    )
