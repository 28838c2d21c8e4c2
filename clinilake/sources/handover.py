"""Export directories that external consumers receive as is, so each holds only one run's files."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clinilake.sources.files import HadoopPath
from clinilake.sources.formats import FORMATS

_RUN_MARKER = "_RUN"


def publish_output(
    spark: SparkSession, output: str, name: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` on a staging directory, move it to ``output/<name>`` and return that path.

    Each run is staged under ``output/_history/<name>``, where the previous run is also archived
    intact. A failed write leaves the previous run in place. An existing target directory without
    a run marker is never modified.
    """
    target = f"{output}/{name}"
    history_dir = f"{output}/_history/{name}"
    current = HadoopPath(spark, target)
    marker = HadoopPath(spark, f"{target}/{_RUN_MARKER}")
    if current.exists() and not marker.exists():
        raise FileExistsError(
            f"{target} holds something other than an earlier hand-over"
        )
    run_id = uuid.uuid4().hex
    write(f"{history_dir}/{run_id}")
    HadoopPath(spark, f"{history_dir}/{run_id}/{_RUN_MARKER}").create_text(run_id)
    if current.exists():
        current.move_to(f"{history_dir}/{uuid.UUID(marker.read_text()).hex}")
    HadoopPath(spark, f"{history_dir}/{run_id}").move_to(target)
    return target


def export_rows(df: DataFrame, output: str, name: str, file_format: str) -> DataFrame:
    """Export ``df`` as plain files and read them back with the same schema."""
    spark = df.sparkSession
    options = FORMATS[file_format]
    writer = df.write.format(file_format).options(**options.write_options)
    folder = publish_output(spark, output, name, writer.save)
    return spark.read.load(folder, file_format, df.schema, **options.read_options)
