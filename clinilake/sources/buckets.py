"""Bucketed Parquet storage, which avoids a shuffle when joining on the bucket key.

Spark only reads bucketing metadata from its catalog. Each directory is registered as an external
table just long enough to write or open it, so no persistent metastore is needed and any session
can read it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinilake.operators.frames import collect_aggregates
from clinilake.sources.files import HadoopPath

# Skew limits, as one task reads a whole bucket: a bucket is too large if it exceeds both this
# multiple of the mean bucket size and this row count.
MAX_SHARES, ALWAYS_FEW_ROWS = 2, 1_000_000


class BucketSpec(NamedTuple):
    """Hash bucketing on ``key`` into ``number`` buckets, each a single file sorted by the key."""

    key: str
    number: int

    def suit(self, rows: DataFrame) -> bool:
        """Return whether every bucket stays within the skew limits, counting null keys too."""
        sizes = rows.groupBy(F.pmod(F.hash(self.key), F.lit(self.number))).count()
        stats = collect_aggregates(
            sizes, largest=F.max("count"), mean=F.sum("count") / self.number
        )
        return (stats["largest"] or 0) <= max(
            MAX_SHARES * (stats["mean"] or 0), ALWAYS_FEW_ROWS
        )

    def write(self, rows: DataFrame, folder: str) -> None:
        writer = rows.repartition(self.number, self.key).write.bucketBy(
            self.number, self.key
        )
        with _temporary_table_name(rows.sparkSession) as name:
            path = HadoopPath(rows.sparkSession, folder).absolute()
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=path)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        with _temporary_table_name(spark) as name:
            escaped = (
                HadoopPath(spark, folder)
                .absolute()
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS"
                f" LOCATION '{escaped}'"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"clinilake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
