"""Stage intermediate results in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from clinilake.sources.files import HadoopPath

# Masters whose executors all run on the driver host.
_LOCAL_MASTERS = ("local", "local-cluster")

_staged_paths: list[HadoopPath] = []
_temporary_paths: ContextVar[list[HadoopPath]] = ContextVar("temporary_stages")
_shared_mounts: set[str] = set()


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; without one, a folder in the SQL warehouse.

    On a cluster, a path of the local file system is refused, unless the setting names it and a
    trial write shows that it is a mount which the executors share.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    folder = (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    )
    if _is_local_on_cluster(spark, folder) and folder not in _shared_mounts:
        if not (checkpoint_dir and _executors_share(spark, folder)):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        _shared_mounts.add(folder)
    return folder


def _is_local_on_cluster(spark: SparkSession, folder: str) -> bool:
    scheme = urlsplit(folder).scheme
    scheme = (
        scheme or urlsplit(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )
    return (
        scheme == "file"
        and spark.sparkContext.master.partition("[")[0] not in _LOCAL_MASTERS
    )


def _executors_share(spark: SparkSession, folder: str) -> bool:
    """Return whether rows written to ``folder`` from every task slot can all be read back."""
    probe_path = _new_folder_path(folder, "trial")
    slots = spark.sparkContext.defaultParallelism
    try:
        return (
            write_and_read(spark.range(slots, numPartitions=slots), probe_path).count()
            == slots
        )
    except (Py4JJavaError, PySparkException):
        return False
    finally:
        HadoopPath(spark, probe_path).remove()


def _new_folder_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/clinilake/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path in the scratch directory and register it for cleanup."""
    folder = _new_folder_path(get_scratch_folder(spark), "stage")
    _temporary_paths.get(_staged_paths).append(HadoopPath(spark, folder))
    return folder


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread staged inside the block."""
    paths: list[HadoopPath] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            path.remove()


def cleanup_staging() -> None:
    """Delete only the intermediate results staged by this process.

    DataFrames returned by jobs may still read them, so call this once those are no longer needed.
    """
    while _staged_paths:
        _staged_paths.pop().remove()


def resolve_output_folder(
    spark: SparkSession, output: str | None, apart_from: object = None
) -> str:
    """Return ``output``, or a new scratch path if the caller only needs the returned DataFrame.

    A job that would apply its input twice if it read its own output passes the input path as
    ``apart_from``; the output path must differ from it.
    """
    if not output:
        return _new_folder_path(get_scratch_folder(spark), "output")
    folder = str(output).rstrip("/")
    if folder == str(apart_from).rstrip("/"):
        raise ValueError(
            f"the output folder must differ from the input folder {folder}"
        )
    return folder


def write_and_read(
    rows: DataFrame, folder: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a directory that does not exist yet, and read them back."""
    rows.write.options(**(options or {})).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Parquet is used rather than ``checkpoint()`` so that downstream steps get column pruning and
    accurate size statistics for join planning. ``options`` are passed to the writer.
    """
    return write_and_read(rows, new_staging_path(rows.sparkSession), options)


class IterationStore:
    """Checkpoints the latest state of an iterative job. ``options`` are passed to the writer."""

    def __init__(self, options: Mapping[str, object] | None = None) -> None:
        self._options = options
        self._last_written: HadoopPath | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Materialize ``state``, then delete this store's previous checkpoint."""
        return self.advance(state, lambda df: df)

    def advance(
        self, state: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Save ``step(state)``, also deleting any intermediate results that ``step`` staged."""
        folder = new_staging_path(state.sparkSession)
        with temporary_stages():
            next_state = write_and_read(step(state), folder, self._options)
        if self._last_written:
            self._last_written.remove()
        self._last_written = HadoopPath(state.sparkSession, folder)
        return next_state
