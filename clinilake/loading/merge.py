"""Merge change messages into stored tables, tolerating out-of-order and duplicate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.plans.messages import ALL_CHANGE_KINDS, UPSERT_KINDS, latest_changes
from clinilake.sources.scratch import materialize, resolve_output_folder
from clinilake.sources.tables import Table
from clinilake.sources.warehouse import Source, Warehouse, write_tables


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes``, at most one per key, recording each message ID as ``source_message_id``.

    A delete removes the row. An insert or update upserts the whole row.
    """
    unchanged = stored.join(changes, stored.columns[0], "anti")
    upserted = changes.filter(F.col("change_kind").isin(*UPSERT_KINDS)).select(
        *stored.columns, F.col("message_id").alias("source_message_id")
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def merge_appointments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge appointment inserts, updates and deletes, write the table to ``output`` and return it.

    Foreign keys are not checked. If the job fails midway, the previous version stays current.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    # Materialize for accurate size stats, so Spark can broadcast a small change set instead of
    # shuffling the table.
    changes = materialize(latest_changes(wh["intake"], "appointment", ALL_CHANGE_KINDS))
    write_tables(
        spark, folder, {"appointment": apply_changes(wh["appointment"], changes)}
    )
    return Table(spark, f"{folder}/appointment").read()


def merge_medication_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the price list, write it to ``output``, and compute the impact of each price change.

    ``value_change`` is the price difference multiplied by the number of items ever prescribed.
    The prices on the prescription items themselves are historical and are never updated.
    """
    wh = Warehouse(spark, source)
    merged = apply_changes(
        wh["medication"], latest_changes(wh["intake"], "medication", UPSERT_KINDS)
    )
    written = write_tables(
        spark, resolve_output_folder(spark, output), {"medication": merged}
    )
    old_prices = wh["medication"].select(
        "medication_id", F.col("current_price").alias("old_price")
    )
    item_counts = (
        wh["prescription_item"]
        .groupBy("medication_id")
        .agg(F.count("*").alias("items"))
    )
    price_delta = F.col("current_price").cast("bigint") - F.col("old_price")
    return (
        written["medication"]
        .join(old_prices, "medication_id", "left")
        .join(item_counts, "medication_id", "left")
        .fillna(0, "items")
        .withColumn("value_change", F.col("items") * price_delta)
    )
