"""Context managers for fault injection and temporary Spark config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from clinilake.plans.dimensions import BRIDGE_LIMIT_SETTING
from clinilake.sources.tables import Table

# Disable size-based broadcast joins so that jobs use the same plans as on a large warehouse.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BRIDGE_LIMIT_SETTING: "-1",
}


@contextmanager
def stopping_at(
    table: str, after_commits: int = 0, committed: bool = False
) -> Iterator[None]:
    """Inject a failure before or after a write to ``table`` commits, and assert that the job raises."""
    original_commit, attempts = Table._commit, count()

    def commit_or_fail(self, written, kept, labels):
        is_target_write = self.folder.endswith(f"/{table}") and "format" in written
        should_fail = is_target_write and next(attempts) >= after_commits
        if committed or not should_fail:
            original_commit(self, written, kept, labels)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Table, "_commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
