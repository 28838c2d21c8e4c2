"""Assign surrogate keys to new rows and detect key conflicts."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinilake.operators.joins import broadcast_if_small, skew_join
from clinilake.operators.ranking import with_row_number
from clinilake.plans.dimensions import calendar_date
from clinilake.plans.messages import insert_keys, message_foreign_keys, stored_keys
from clinilake.schema import TABLES
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.warehouse import Source, Warehouse, write_tables

TABLE_KEY_COLUMNS = ["target_table", "row_key"]
IDENTITY_TABLES = tuple(spec.name for spec in TABLES.values() if spec.identity)


def _checked_next_key(max_key: Column, offset: Column) -> Column:
    key = F.try_add(F.greatest(max_key, F.lit(0)).cast("bigint"), offset)
    return F.coalesce(key, F.raise_error("a new key would pass the bigint range"))


def assign_surrogate_keys(
    keyless: DataFrame, supplied: DataFrame, wh: Warehouse
) -> DataFrame:
    """Assign ``row_key`` in ``message_id`` order, above each table's stored and supplied keys.

    The keys are deterministic, so task retries and reruns produce the same values.
    """
    used_keys = stored_keys(wh, IDENTITY_TABLES).unionByName(
        supplied.select(*TABLE_KEY_COLUMNS)
    )
    max_keys = used_keys.groupBy("target_table").agg(F.max("row_key").alias("largest"))
    return (
        with_row_number(keyless, ["target_table"], "message_id", "position")
        .join(broadcast_if_small(materialize(max_keys)), "target_table", "left")
        .withColumn("row_key", _checked_next_key(F.col("largest"), F.col("position")))
        .select(*keyless.columns)
    )


def find_referenced_stored_keys(messages: DataFrame, wh: Warehouse) -> DataFrame:
    """Return the stored keys that schema-valid messages use as primary or foreign keys.

    This is a load's only join with the warehouse. For a small delivery, Spark broadcasts the
    message keys, so the stored tables are scanned but not shuffled.
    """
    valid_messages = messages.filter("fits")
    parent_keys = message_foreign_keys(valid_messages).select("parent", "parent_key")
    referenced_keys = (
        valid_messages.select(*TABLE_KEY_COLUMNS).union(parent_keys).distinct()
    )
    return materialize(stored_keys(wh).join(referenced_keys, TABLE_KEY_COLUMNS))


def flag_key_conflicts(messages: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Add ``key_taken``, true if the supplied key is stored or appears in an earlier message."""
    duplicate_keys = (
        messages.select(*TABLE_KEY_COLUMNS, "message_id")
        .dropna()
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("holders"),
            F.when(F.count("message_id") == F.count("*"), F.min("message_id")).alias(
                "owner"
            ),
        )
        .filter(F.col("holders") > 1)
    )
    has_conflict = F.col("holders").isNotNull() & ~F.col("owner").eqNullSafe(
        F.col("message_id")
    )
    joined = skew_join(messages, duplicate_keys, ["row_key", "target_table"], "left")
    return joined.select(*messages.columns, has_conflict.alias("key_taken"))


def assign_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key of every schema-valid insert into a table with an identity column.

    A supplied key is kept even if it is a duplicate. The other rows get consecutive keys.
    """
    wh = Warehouse(spark, source)
    keys = materialize(insert_keys(wh["intake"], IDENTITY_TABLES))
    messages = keys.withColumn("was_supplied", F.col("row_key").isNotNull())
    supplied = messages.filter("was_supplied")
    generated = assign_surrogate_keys(
        messages.filter(~F.col("was_supplied")), supplied, wh
    )
    return supplied.unionByName(generated).withColumnRenamed("row_key", "assigned_key")


def build_calendar(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: datetime.date = datetime.date(1920, 1, 1),
    last_day: datetime.date = datetime.date(2030, 12, 31),
) -> DataFrame:
    """Populate the calendar for a date range and return each date in the range with its key.

    All stored rows are written to ``output`` unchanged. Missing dates are added with keys assigned
    in date order after the maximum key, so rerunning the job on its own output adds nothing.
    """
    stored = Warehouse(spark, source)["calendar"]
    existing_dates = stored.groupBy(calendar_date().alias("calendar_date")).agg(
        F.min("date_id").alias("date_id")
    )
    date_spine = spark.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("calendar_date")
    )
    is_new = F.col("date_id").isNull()
    # An unpartitioned window is safe here: the years 1 to 9999 have fewer than four million days.
    new_key = _checked_next_key(
        stored.agg(F.max("date_id")).scalar(),
        F.count_if(is_new).over(Window.orderBy("calendar_date")),
    )
    days = date_spine.join(existing_dates, "calendar_date", "left").select(
        "calendar_date",
        F.coalesce("date_id", new_key).alias("date_id"),
        F.dayofmonth("calendar_date").alias("day_no"),
        F.month("calendar_date").alias("month_no"),
        F.year("calendar_date").alias("year_no"),
        is_new.alias("is_new"),
    )
    full_calendar = stored.unionByName(days.filter("is_new").select(*stored.columns))
    write_tables(
        spark, resolve_output_folder(spark, output), {"calendar": full_calendar}
    )
    return days
