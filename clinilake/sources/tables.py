"""Versioned tables with atomic commits, so readers never see a partial write.

Each write goes to its own directory and then commits a numbered manifest under ``_versions`` that
lists the table's current data directories. An interrupted job commits no manifest, so the previous
version stays current. Nothing is overwritten or deleted.

A write may carry a ``label``, an idempotency key that identifies its input. Repeating a labelled
write is a no-op, which lets a restarted job skip completed work.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinilake.operators.frames import empty_frame, latest_per_key
from clinilake.sources.buckets import BucketSpec
from clinilake.sources.files import HadoopPath
from clinilake.sources.formats import FORMATS

# Upserts are merged on read, and compacted into one directory once there are this many.
MAX_UPSERT_FOLDERS = 16

_PARTITION_COLUMN = "part"
_DATA_FOLDER_PATTERN = re.compile("v[0-9]+-[0-9a-f]{32}")


class VersionLog:
    """A single-writer commit log of JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{version:010d}.json")

    def latest(self) -> int:
        """Return the latest version, or 0. Uses binary search, as long streams commit many."""
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        first_missing = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not self._file(n).exists(),
        )
        return first_missing - 1

    def get(self, version: int) -> dict:
        return json.loads(self._file(version).read_text()) if version else {}

    def add(self, version: int, record: Mapping) -> None:
        self._file(version).create_text(json.dumps(record))


class Table:
    """A versioned table, opened at its latest version unless ``version`` is given."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = str(folder)
        self._log = VersionLog(spark, f"{folder}/_versions")
        self.version = self._log.latest() if version is None else version
        self._record = self._log.get(self.version)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def labels(self) -> list[str]:
        """The labels of the last full overwrite and of all subsequent writes."""
        return self._record.get("labels", [])

    @property
    def buckets(self) -> BucketSpec | None:
        """The table's bucket spec, if the last write was bucketed."""
        return (
            BucketSpec(*self._record["buckets"])
            if self._record.get("buckets")
            else None
        )

    @property
    def _parts(self) -> list[str]:
        return self._record.get("parts", [])

    def data_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return self._folders(self._parts, partitions)

    def superseded_folders(self) -> list[str]:
        """Return data directories unused by this version; safe to delete once the job finishes."""
        in_use = {part.partition("/")[0] for part in self._parts}
        data_dirs = filter(
            _DATA_FOLDER_PATTERN.fullmatch,
            HadoopPath(self.spark, self.folder).subfolders(),
        )
        return [f"{self.folder}/{name}" for name in data_dirs if name not in in_use]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table with its stored schema, optionally limited to ``partitions``."""
        rows = self._load(self.data_folders(partitions))
        if keys := self._record.get("keys"):
            merged = (
                latest_per_key(rows, keys, ["_version"])
                if len(self._parts) > 1
                else rows
            )
            return merged.filter("_keep").drop("_version", "_keep")
        return rows

    def read_last_write(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read only the rows added by this version."""
        return self._load(self._folders(self._record.get("added", []), partitions))

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit({"schema": schema.jsonValue(), "added": []}, [], [])
        return self

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        partition: Column | None = None,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ) -> "Table":
        """Overwrite the table with ``rows``, optionally bucketed or partitioned."""
        if label not in self.labels:
            self._commit(
                self._write(rows, partition, file_format, buckets), [], [label]
            )
        return self

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        partition: Column | None = None,
        replacing: Sequence[str] = (),
    ) -> "Table":
        """Append ``rows``, dropping the existing rows of the partitions listed in ``replacing``."""
        if label not in self.labels:
            metadata = self._write(rows, partition)
            self._commit(
                metadata, self._parts_outside(replacing), [*self.labels, label]
            )
        return self

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        values: Sequence[str],
        label: str | None = None,
    ) -> "Table":
        """Overwrite the partitions listed in ``values`` from ``rows``; all others keep their files.

        A listed partition with no matching rows becomes empty. This write is already idempotent,
        so ``label`` is recorded but not checked.
        """
        metadata = self._write(rows.filter(partition.isin(list(values))), partition)
        self._commit(metadata, self._parts_outside(values), [*self.labels, label])
        return self

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        *,
        keep: Column | None = None,
    ) -> "Table":
        """Upsert ``rows`` by ``keys``, deleting the keys for which ``keep`` is false.

        Between compactions only these rows are written, so the cost scales with the size of the
        change rather than the table.
        """
        if label in self.labels:
            return self
        changes = rows.withColumns(
            {
                "_version": F.lit(self.version + 1),
                "_keep": F.lit(True) if keep is None else keep,
            }
        )
        retained_parts, labels = self._parts, self.labels
        if len(retained_parts) >= MAX_UPSERT_FOLDERS:
            history = self._load(self.data_folders()).unionByName(changes)
            changes = latest_per_key(history, keys, ["_version"]).filter("_keep")
            retained_parts, labels = [], []
        self._commit(
            {**self._write(changes), "keys": list(keys)},
            retained_parts,
            [*labels, label],
        )
        return self

    def _parts_outside(self, partitions: Iterable[str]) -> list[str]:
        replaced = set(_filter_partitions(self._parts, partitions))
        return [part for part in self._parts if part not in replaced]

    def _folders(self, parts: list[str], partitions: Iterable[str] | None) -> list[str]:
        selected = (
            parts if partitions is None else _filter_partitions(parts, partitions)
        )
        return [f"{self.folder}/{part}" for part in selected]

    def _load(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        schema = StructType.fromJson(self._record["schema"])
        if not folders:
            return empty_frame(self.spark, schema)
        if self.buckets:
            return self.buckets.read(self.spark, *folders, schema)
        file_format = self._record["format"]
        options = {**FORMATS[file_format].read_options, "recursiveFileLookup": "true"}
        return self.spark.read.load(folders, file_format, schema, **options)

    def _write(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        file_format: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> dict:
        """Write ``rows`` to a new directory, which is invisible to readers until committed."""
        file_format = file_format or self._record.get("format", "parquet")
        options = FORMATS[file_format].write_options
        name = f"v{self.version + 1}-{uuid.uuid4().hex}"
        target = f"{self.folder}/{name}"
        metadata = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "added": [name],
        }
        if buckets:
            buckets.write(rows, target)
            return metadata | {"format": "parquet", "buckets": buckets}
        if partition is None:
            rows.write.save(target, file_format, **options)
            return metadata
        writer = rows.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.save(target, file_format, **options)
        added = [
            f"{name}/{folder}" for folder in HadoopPath(self.spark, target).subfolders()
        ]
        return metadata | {"added": added}

    def _commit(
        self, metadata: dict, kept: list[str], labels: list[str | None]
    ) -> None:
        record = {
            **metadata,
            "parts": kept + metadata["added"],
            "labels": list(filter(None, labels)),
        }
        self._log.add(self.version + 1, record)
        self.version += 1
        self._record = record


def _filter_partitions(parts: list[str], values: Iterable[str]) -> list[str]:
    folders = {f"{_PARTITION_COLUMN}={value}" for value in values}
    return [part for part in parts if part.rpartition("/")[2] in folders]
