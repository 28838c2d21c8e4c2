"""Read warehouse tables by name with their declared schemas."""

import hashlib
import os
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from clinilake.operators.frames import empty_frame
from clinilake.operators.hot_keys import is_hot_key
from clinilake.operators.joins import broadcast_if_small
from clinilake.schema import (
    OPTIONAL_TABLES,
    AUXILIARY_TABLES,
    STORED_TABLES,
    TABLES,
    get_table_spec,
)
from clinilake.sources.buckets import BucketSpec
from clinilake.sources.files import HadoopPath
from clinilake.sources.parallel import run_concurrently
from clinilake.sources.tables import Table, VersionLog

Source = str | os.PathLike | Mapping[str, DataFrame]


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has a different type."""


class Warehouse(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for one warehouse.

    ``source`` is a directory with one ``<table>.parquet`` file or directory per table, the output
    directory of a load job, or a mapping of existing DataFrames. Each table's files are listed
    once, so every step of a job reads the same snapshot.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._frames = source if isinstance(source, Mapping) else None
        self._folder = (
            None if isinstance(source, Mapping) else os.fspath(source).rstrip("/")
        )
        self._opened: dict[str, DataFrame] = {}
        self._probed: dict[tuple[str, str], Column] = {}
        self._probing = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        if self._frames is not None:
            return name in self._frames
        return (
            name in self._released
            or HadoopPath(self.spark, self._plain_path(name)).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in (*TABLES, *AUXILIARY_TABLES) if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    @property
    def has_files(self) -> bool:
        """Whether the tables are read from a directory rather than passed in as DataFrames."""
        return self._frames is None

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self[name])

    def is_hot(self, name: str, key: str) -> Column:
        """Return a predicate matching a column's hot keys. Detection runs once per column."""
        if isinstance(self._frames, Warehouse):
            return self._frames.is_hot(name, key)
        with self._probing:
            if (name, key) not in self._probed:
                self._probed[name, key] = is_hot_key(self[name], key)
        return self._probed[name, key]

    def is_bucketed(self, name: str, key: str) -> bool:
        """Return whether a table is bucketed by ``key``, in which case it needs no salting."""
        if self._frames is not None:
            return isinstance(self._frames, Warehouse) and self._frames.is_bucketed(
                name, key
            )
        buckets = name in self._released and self._written(name).buckets
        return bool(buckets) and buckets.key == key

    def verify(self, names: Iterable[str] = STORED_TABLES) -> "Warehouse":
        """Raise on a missing column or type mismatch, which a plain read would fill with nulls."""
        run_concurrently(self.spark, names, self._verify_table)
        return self

    def create_views(self, names: Iterable[str] = STORED_TABLES) -> "Warehouse":
        """Register the tables as temporary views for use in ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)
        return self

    def fingerprint(self, names: Iterable[str] = STORED_TABLES) -> str:
        """Return a digest of the tables' files, used to distinguish a restart from new input.

        DataFrames passed in by the caller have no stable identity and always count as new input.
        """
        if self._frames is not None:
            return uuid.uuid4().hex
        digest = hashlib.sha256()
        for name in filter(self.__contains__, names):
            digest.update(repr(sorted(self[name].inputFiles())).encode())
            if path := self._plain_path(name):
                digest.update(HadoopPath(self.spark, path).stamp().encode())
        return digest.hexdigest()

    @cached_property
    def _released(self) -> dict[str, int]:
        log = _release_log(self.spark, self._folder)
        return log.get(log.latest())

    def _written(self, name: str) -> Table:
        return Table(self.spark, f"{self._folder}/{name}", self._released[name])

    def _plain_path(self, name: str) -> str | None:
        if self._frames is not None or name in self._released:
            return None
        return f"{self._folder}/{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        spec = get_table_spec(name)
        if name in OPTIONAL_TABLES and name not in self:
            return empty_frame(self.spark, spec.schema)
        if path := self._plain_path(name):
            return self.spark.read.schema(spec.schema).parquet(path)
        return self._as_found(name).select(*spec.columns)

    def _as_found(self, name: str) -> DataFrame:
        if self._frames is not None:
            return self._frames[name]
        if name in self._released:
            return self._written(name).read()
        return self.spark.read.parquet(self._plain_path(name))

    def _verify_table(self, name: str) -> None:
        actual_types = dict(self._as_found(name).dtypes)
        for column in get_table_spec(name).schema:
            expected = column.dataType.simpleString()
            if actual_types.get(column.name) != expected:
                actual = actual_types.get(column.name, "missing")
                raise SchemaMismatch(
                    f"{name}.{column.name} is declared {expected} but is {actual}"
                )


def _release_log(spark: SparkSession, folder: str) -> VersionLog:
    return VersionLog(spark, f"{folder}/_releases")


def publish_release(
    spark: SparkSession, folder: str, tables: Mapping[str, Table]
) -> Warehouse:
    """Atomically publish new versions of the tables in ``folder`` to readers."""
    log = _release_log(spark, folder)
    latest = log.latest()
    current_versions = log.get(latest)
    new_versions = {
        **current_versions,
        **{name: table.version for name, table in tables.items()},
    }
    if new_versions != current_versions:
        log.add(latest + 1, new_versions)
    return Warehouse(spark, folder)


def write_tables(
    spark: SparkSession,
    folder: str,
    dataframes: Mapping[str, DataFrame],
    label: str | None = None,
    buckets: Mapping[str, BucketSpec] | None = None,
) -> Warehouse:
    """Overwrite tables of the warehouse in ``folder`` and publish them as a single release.

    Each table is bucketed by its spec in ``buckets``, unless a hot key would skew the buckets.
    """

    def write_table(name: str) -> Table:
        requested = (buckets or {}).get(name)
        layout = requested if requested and requested.suit(dataframes[name]) else None
        return Table(spark, f"{folder}/{name}").replace(
            dataframes[name], label, buckets=layout
        )

    return publish_release(
        spark, folder, run_concurrently(spark, dataframes, write_table)
    )
