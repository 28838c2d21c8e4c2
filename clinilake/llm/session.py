"""Recommended Spark session settings for corpus jobs. They do not affect results.

Operators never modify the session. Create one with ``build_session``, or pass ``CORPUS_SETTINGS``
to your own builder.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake import session

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CORPUS_SETTINGS = {
    # Each Arrow batch is copied several times off-heap when it is sent to a Python worker.
    BATCH_BYTES_KEY: str(4 * 1024 * 1024),
    # Once a step's result is written, its shuffle files are never read again.
    SHUFFLE_CLEANUP_KEY: "true",
}

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the library's session with ``CORPUS_SETTINGS``, overridden by ``settings``."""
    return session.build_session(master, {**CORPUS_SETTINGS, **(settings or {})})


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup unless the session configures it explicitly.

    The override is reference-counted and is unset when the last caller exits.
    """
    with _cleanup_lock:
        is_managed = (
            spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, CORPUS_SETTINGS[SHUFFLE_CLEANUP_KEY])
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point that may receive an external session, such as from a scheduler.

    Explicit session settings are preserved. Otherwise, shuffle cleanup is enabled while the job
    runs, and the batch size is set and left in place because the result is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_KEY, CORPUS_SETTINGS[BATCH_BYTES_KEY])
        with _enable_shuffle_cleanup(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger JVM garbage collection on the executors so that they release unused heap.

    Otherwise the heap stays at its peak size from the largest shuffle, while Python workers need
    memory in the same container. One task per slot normally reaches every executor.
    """
    slots = spark.sparkContext.defaultParallelism
    gc_call = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(slots, numPartitions=slots).select(gc_call).write.save(
        format="noop", mode="append"
    )


def pipeline_stage(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Like ``corpus_job``, but first free executor memory left by the application's prior jobs."""

    @corpus_job
    @wraps(step)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        trigger_executor_gc(spark)
        return step(spark, *args, **kwargs)

    return wrapper
