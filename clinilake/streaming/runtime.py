"""Shared streaming utilities: file sources, restartable queries and idempotent sinks.

The jobs accept arbitrarily late data, so none of them sets a watermark. All their state is in
Spark's state store, and a micro-batch touches only the keys it contains. Each sink keeps its
checkpoint in its own folder, and skips a replayed batch that it has already written.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clinilake.schema import get_table_spec
from clinilake.sources.files import HadoopPath
from clinilake.sources.tables import Table

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State is never evicted, so keep it on disk and upload only each batch's changelog.
_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate enabled, even an empty store preallocates 4 MB of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# With format version 3, a join opens and commits one state store per partition instead of four.
# Only RocksDB supports this format, and a checkpoint keeps the format it was created with.
_ROCKSDB_JOIN_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size of a streaming job.

    By default the job processes all available files and stops, which suits scheduled runs. With an
    ``interval`` such as ``"1 minute"`` it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, folder: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read ``folder/<table>.parquet`` as a stream with its declared schema.

    The path is either a folder that receives new files or a single file.
    """
    path = f"{folder}/{table}.parquet"
    if HadoopPath(spark, path).is_file():
        # The file source requires a folder or a glob, so match the single file with a glob.
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
        path = f"{escaped_folder}/{{{table}.parquet}}"
    # By default Spark ignores new files with a timestamp over a week older than the newest seen.
    reader = spark.readStream.schema(get_table_spec(table).schema).option(
        "maxFileAge", "36500d"
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(path)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, unless already configured."""
    is_rocksdb = (
        spark.conf.get(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER
    )
    defaults = _STATE_SETTINGS | (_ROCKSDB_JOIN_SETTINGS if is_rocksdb else {})
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_streams(
    spark: SparkSession, trigger_config: TriggerConfig, *sinks: DataStreamWriter
) -> None:
    """Run the sinks concurrently from their last checkpoints. If one fails, all are stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        with _query_start_lock, _state_store_defaults(spark):
            for sink in sinks:
                active_queries.append(sink.trigger(**trigger).start())
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def append_sink(df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a sink that appends each row exactly once to Parquet files in ``folder``."""
    checkpoint = f"{folder}/_checkpoint"
    return df.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )


def upsert_sink(
    agg_df: DataFrame, keys: Sequence[str], folder: str, keep: Column | None = None
) -> DataStreamWriter:
    """Return a sink that upserts an aggregate's updated rows into the table in ``folder``."""
    table = Table(agg_df.sparkSession, folder).create(agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in table.labels:
            # Spark commits the aggregation state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, keys, label, keep=keep)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", f"{folder}/_checkpoint")


def run_streaming_upsert(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_config: TriggerConfig,
    keep: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table in ``folder`` and return the table's rows."""
    run_streams(
        agg_df.sparkSession, trigger_config, upsert_sink(agg_df, keys, folder, keep)
    )
    return Table(agg_df.sparkSession, folder).read()
