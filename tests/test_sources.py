import csv
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinilake import Table, Warehouse, quality
from clinilake.sources import scratch, tables
from clinilake.sources.formats import FORMATS
from clinilake.sources.scratch import IterationStore, materialize, get_scratch_folder
from clinilake.sources.warehouse import SchemaMismatch
from tests.support.awkward import NAMES
from tests.support.building import write_rows
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.golden import GOLDEN


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(2))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        Table(spark, tmp_path).replace(failing_df)
    assert_same_rows(Table(spark, tmp_path).read(), [(0,), (1,)])


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_replace_deletes_nothing_and_keeps_old_versions_readable(spark, tmp_path):
    (first_folder,) = Table(spark, tmp_path).replace(spark.range(1)).data_folders()
    (tmp_path / "_checkpoint").mkdir()
    table = Table(spark, tmp_path).replace(spark.range(5, 6))
    assert to_tuples(table.read()) == [(5,)]
    assert to_tuples(Table(spark, tmp_path, version=1).read()) == [(0,)]
    assert table.superseded_folders() == [first_folder]


def test_labelled_append_is_idempotent(spark, tmp_path):
    for label in ("a", "b", "a", "b"):
        Table(spark, tmp_path).append(spark.range(1), label)
    assert Table(spark, tmp_path).read().count() == 2


def test_concurrent_write_to_same_version_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert Table(spark, tmp_path).read().count() == 1


def test_version_log_returns_latest_version(spark, tmp_path):
    log = tables.VersionLog(spark, str(tmp_path))
    for version in range(1, 19):
        assert log.latest() == version - 1
        log.add(version, {"n": version})


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(3), partition=F.col("id"))
    untouched_folders = table.data_folders(["0"])
    table.replace_partitions(spark.range(2, 9), F.col("id"), ["1", "2", "3"])
    assert_same_rows(table.read(), [(0,), (2,), (3,)])
    assert table.data_folders(["0"]) == untouched_folders


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERT_FOLDERS", 2)
    expected_state = {}
    for changes in (
        {1: 5, 2: 5, None: 5},
        {1: 0, None: 3},
        {3: 1},
        {1: 2, 2: 0},
        {4: 0},
    ):
        changes_df = spark.createDataFrame(
            pa.table({"key": [*changes], "n": [*changes.values()]})
        )
        Table(spark, tmp_path).upsert(changes_df, ["key"], keep=F.col("n") > 0)
        expected_state |= changes
        assert_same_rows(
            Table(spark, tmp_path).read(),
            [row for row in expected_state.items() if row[1]],
        )
        assert len(Table(spark, tmp_path).data_folders()) <= 2


@pytest.mark.parametrize("file_format", FORMATS)
def test_special_characters_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        *NAMES,
        '"',
        '""',
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        '\\"',
        '","',
    ]
    df = spark.createDataFrame(
        pa.table({"first": texts, "n": range(len(texts)), "last": texts})
    )
    assert_same_rows(
        Table(spark, tmp_path).replace(df, file_format=file_format).read(), df
    )


def test_csv_output_is_compatible_with_standard_csv_reader(spark, tmp_path):
    texts = ["a\rb", "a\nb", 'a"b', " a,b "]
    df = spark.createDataFrame(pa.table({"text": texts})).coalesce(1)
    (folder,) = Table(spark, tmp_path).replace(df, file_format="csv").data_folders()
    with next(Path(folder).glob("*.csv")).open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (
            {"specialty_id": [1]},
            "specialty.specialty_name is declared string but is missing",
        ),
        (
            {"specialty_id": ["1"]},
            "specialty.specialty_id is declared bigint but is string",
        ),
    ],
)
def test_scan_raises_schema_mismatch_naming_missing_or_mistyped_column(
    spark, warehouse, columns, complaint
):
    source = warehouse()
    pq.write_table(pa.table(columns), f"{source}/specialty.parquet")
    with pytest.raises(SchemaMismatch, match=complaint):
        quality.table_scan(spark, source)


def test_scan_registers_tables_as_sql_views(spark, warehouse):
    quality.table_scan(spark, warehouse(**GOLDEN))
    assert (
        spark.sql("SELECT * FROM appointment JOIN patient USING (patient_id)").count()
        == 11
    )


def test_fingerprint_changes_only_when_files_change(spark, warehouse):
    source = warehouse(**GOLDEN)
    original_fingerprint = Warehouse(spark, source).fingerprint()
    assert Warehouse(spark, source).fingerprint() == original_fingerprint
    write_rows(Path(source, "payment.parquet"), "payment", GOLDEN["payment"][1:])
    assert Warehouse(spark, source).fingerprint() != original_fingerprint


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_folder_falls_back_to_sql_warehouse_dir():
    session = mock.Mock(conf={"spark.sql.warehouse.dir": "hdfs:///catalog/"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert get_scratch_folder(session) == "hdfs:///catalog/_scratch"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_without_shared_storage_is_rejected():
    cluster = mock.Mock(conf={"spark.sql.warehouse.dir": "file:/home/spark-warehouse"})
    cluster.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster)


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the session patched to simulate a cluster with remote executors."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "_shared_mounts", set())
    return spark


def test_local_checkpoint_dir_is_rejected_if_not_shared_with_executors(
    cluster, monkeypatch
):
    monkeypatch.setattr(
        scratch, "write_and_read", lambda df, folder: df.filter("id > 0")
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        materialize(cluster.range(1))


def test_shared_mount_is_accepted_and_checked_only_once(cluster):
    with mock.patch.object(
        scratch, "_executors_share", wraps=scratch._executors_share
    ) as mount_check_spy:
        folders = {get_scratch_folder(cluster), get_scratch_folder(cluster)}
    assert (
        folders == {cluster.conf.get("spark.checkpoint.dir")}
        and mount_check_spy.call_count == 1
    )
    assert not list(Path(*folders).glob("clinilake/trial-*"))


def get_staged_file_path(staged_df) -> Path:
    return Path(staged_df.inputFiles()[0].removeprefix("file://"))


def test_advance_deletes_only_files_staged_during_the_step(spark):
    input_df = materialize(spark.range(3))
    step_files = []

    def step(df):
        doubled_df = materialize(df.select((2 * F.col("id")).alias("id")))
        step_files.append(get_staged_file_path(doubled_df))
        return doubled_df

    assert_same_rows(IterationStore().advance(input_df, step), [(0,), (2,), (4,)])
    assert get_staged_file_path(input_df).exists() and not step_files[0].exists()


def test_iteration_store_deletes_only_its_own_previous_state(spark):
    store = IterationStore()
    first_df = store.save(spark.range(1))
    first_file = get_staged_file_path(first_df)
    assert first_file.exists()
    second_df = store.save(first_df.select((F.col("id") + 1).alias("id")))
    assert to_tuples(second_df) == [(1,)] and not first_file.exists()
