"""Run NumPy and Arrow functions on Spark record batches and groups.

A task function takes Arrow data and yields dictionaries that map column names to values. The
output is cast to the declared schema, and missing columns are filled with nulls.
"""

import ctypes
import io
import platform
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinilake.llm.arrays import split_by_weight
from clinilake.sources.files import HadoopPath
from clinilake.sources.scratch import resolve_output_folder

Columns = Mapping[str, object]

# Texts are processed in slices of this size to bound task memory regardless of Spark's batch size.
# A single text is never split, so an oversized text produces a correspondingly larger slice.
SLICE_BYTES = 2 * 1024 * 1024

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{resolve_output_folder(spark, None)}.zip"
    HadoopPath(spark, zip_path).create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    _ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise retain their peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        if isinstance(values, np.ndarray | list):
            return pa.array(values, field.type)
        return pa.repeat(pa.scalar(values, field.type), num_rows)

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def _to_arrow_table(outputs: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [_to_record_batch(output, schema) for output in outputs], schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(batches):
        _release_unused_memory()
        yield from (
            _to_record_batch(output, arrow_schema)
            for batch in batches
            for output in func(batch)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def text_slices(
    batch: pa.RecordBatch, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive row slices with about ``target_bytes`` of ``text`` each."""
    boundaries = split_by_weight(
        pc.binary_length(batch["text"]).to_numpy(), target_bytes
    )
    return (batch[start:end] for start, end in pairwise(boundaries))


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``func`` computes per row."""
    passthrough_schema = df.drop("text").schema

    def process_batch(batch):
        for batch_slice in text_slices(batch):
            yield {name: batch_slice[name] for name in passthrough_schema.names} | func(
                batch_slice["text"]
            )

    return map_batches(
        df, process_batch, f"{passthrough_schema.toNullable().toDDL()}, {schema}"
    )


def _group_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> GroupedData:
    return (df.repartition(num_partitions, *keys) if num_partitions else df).groupBy(
        *keys
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Set ``num_partitions`` to control parallelism when the size of the workload is known.
    """
    arrow_schema = _prepare_arrow_task(df, schema)
    grouped = _group_by_keys(df, [key], num_partitions)
    return grouped.applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``func`` for each key in ``left_df``."""
    arrow_schema = _prepare_arrow_task(left_df, schema)

    def process_cogroup(left_table, right_table):
        return _to_arrow_table(
            func(left_table, right_table) if left_table.num_rows else (), arrow_schema
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
    right_grouped = _group_by_keys(
        right_df.toDF(*right_df.columns), keys, num_partitions
    )
    return (
        _group_by_keys(left_df, keys, num_partitions)
        .cogroup(right_grouped)
        .applyInArrow(process_cogroup, schema)
    )
