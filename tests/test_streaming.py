"""Check that streaming jobs produce the same rows regardless of batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from clinilake import Table, streaming
from clinilake.streaming.bookings import read_sessions
from clinilake.streaming.intake import read_ingested
from clinilake.streaming.payments import read_payment_matches
from clinilake.streaming.runtime import TriggerConfig
from tests.support.awkward import generate_edge_case_tables
from tests.support.building import INPUT_TABLES, make_calendar_rows, message, write_rows
from tests.support.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.faults import settings

STREAMED_TABLES = (
    "appointment",
    "intake",
    "payment",
    "prescription",
    "prescription_item",
)
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


class IncrementalSource:
    """A source warehouse directory whose fact tables are appended to one file at a time."""

    def __init__(self, base_dir: Path, **static_tables):
        self.source = str(base_dir / "source")
        self.output = base_dir / "output"
        self._deliveries = 0
        for name in INPUT_TABLES:
            path = Path(self.source, f"{name}.parquet")
            if name in STREAMED_TABLES:
                path.mkdir(parents=True)
            else:
                write_rows(path, name, static_tables.get(name, ()))

    def deliver(self, **tables) -> None:
        self._deliveries += 1
        for name, rows in tables.items():
            write_rows(
                Path(self.source, f"{name}.parquet/{self._deliveries}.parquet"),
                name,
                rows,
            )


def make_out_of_order_runner(spark, job, base_dir: Path):
    """Return a function that appends the given thirds of the shuffled edge-case tables and runs the job."""
    tables = generate_edge_case_tables()
    for name in STREAMED_TABLES:
        random.Random(name).shuffle(tables[name])
    feed = IncrementalSource(base_dir, **tables)

    def run_job(*batch_indices):
        for index in batch_indices:
            feed.deliver(**{name: tables[name][index::3] for name in STREAMED_TABLES})
        return job(
            spark, feed.source, feed.output, pace=TriggerConfig(files_per_batch=1)
        )

    return run_job


@pytest.mark.parametrize(
    "job, sink",
    [
        (streaming.stream_intake_ingest, "landing"),
        (streaming.stream_payment_matching, "payment_matches"),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward, tmp_path, job, sink):
    def simulate_crash_before_commit(*log_dirs: str) -> None:
        for log_dir in log_dirs:
            for filename in ("1", ".1.crc"):
                (tmp_path / "output" / sink / log_dir / filename).unlink()

    run_job = make_out_of_order_runner(spark, job, tmp_path)
    run_job(0, 1)
    simulate_crash_before_commit("_spark_metadata", "_checkpoint/commits")
    run_job()
    simulate_crash_before_commit("_checkpoint/commits")
    assert_matches_sql(run_job(2), job, awkward)


def test_very_late_message_is_ingested_without_rescanning_history(
    spark, tmp_path, monkeypatch
):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    feed = IncrementalSource(tmp_path)

    def deliver_messages(*message_ids: int) -> None:
        feed.deliver(intake=[message(n, "specialty", f"{n}|Name") for n in message_ids])

    for file_index in range(1, 51):
        deliver_messages(2 * file_index, 2 * file_index + 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        streaming.stream_intake_ingest(
            spark, feed.source, feed.output, pace=TriggerConfig(10)
        )
        # Truncate all existing input and output files so that any batch that rereads them fails.
        original_contents = {
            file: file.read_bytes() for file in tmp_path.glob("*/*/**/*.parquet")
        }
        for file in original_contents:
            file.write_bytes(b"")
        deliver_messages(0, 2)
        streaming.stream_intake_ingest(spark, feed.source, feed.output)
    for file, content in original_contents.items():
        file.write_bytes(content)

    last_progress = queries[-1].lastProgress
    assert len(original_contents) > 50 and last_progress.numInputRows == 2
    assert (
        max(operator.numRowsUpdated for operator in last_progress.stateOperators) <= 2
    )
    ingested_df = read_ingested(spark, feed.output, "specialty").select(
        "specialty_id", "specialty_name"
    )
    assert_same_rows(ingested_df, [(n, "Name") for n in (0, *range(2, 102))])


def test_invalid_line_is_quarantined_with_raw_text(spark, tmp_path):
    feed = IncrementalSource(tmp_path)
    feed.deliver(
        intake=[message(1, "payment", "1|2|3|x"), message(2, "payment", "1|2||4")]
    )
    streaming.stream_intake_ingest(spark, feed.source, feed.output)
    ((*_, reason, column, line),) = to_tuples(
        read_ingested(spark, feed.output, "quarantine")
    )
    assert (reason, column, line) == ("bad_value", "amount", "1|2|3|x")
    (payment,) = to_tuples(read_ingested(spark, feed.output, "payment"))
    assert payment[-4:] == (1, 2, None, 4)


def test_prescription_is_unmatched_until_a_payment_within_ninety_days(spark, tmp_path):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 100))

    def ingest_and_get_matches(**tables):
        feed.deliver(**tables)
        streaming.stream_payment_matching(spark, feed.source, feed.output)
        return to_tuples(
            read_payment_matches(spark, feed.output).select("payment_id", "delay_days")
        )

    assert ingest_and_get_matches(prescription=[(1, 0)], payment=[(1, 1, 91, 5)]) == [
        (None, None)
    ]
    assert ingest_and_get_matches(payment=[(2, 1, 90, 5)]) == [(2, 90)]


def test_join_key_that_becomes_skewed_mid_stream_is_spread_across_tasks(
    spark, tmp_path
):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 2))
    payments = [(n, n if n % 3 else 0, 1, 5) for n in range(6000)]
    batches = [
        {},
        {"prescription": [(0, 0)], "payment": payments[:3]},
        {"payment": payments[3:]},
        {"prescription": [(n, 0) for n in range(1, 30) if n % 3]},
    ]
    for tables in batches:
        feed.deliver(**tables)
        matches_df = streaming.stream_payment_matching(spark, feed.source, feed.output)
    expected = [(key, payment_id) for payment_id, key, *_ in payments if key < 30]
    assert_same_rows(matches_df.select("prescription_id", "payment_id"), expected)
    files = (feed.output / "payment_matches/entry=match").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2000 / 4


def test_duplicate_rows_each_match_and_null_join_keys_never_match(spark, tmp_path):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 3))
    payments = [
        (1, 1, 1, 5),
        (1, 1, 1, 5),
        (None, -1, 2, 5),
        (2, None, 1, 5),
        (3, 11, None, 5),
    ]
    batches = [
        {"prescription": [(1, 0), (11, 0), (None, 0), (12, None)], "payment": payments},
        {"prescription": [(1, 1), (11, 0), (-1, 0)]},
    ]
    for tables in batches:
        feed.deliver(**tables)
        matches_df = streaming.stream_payment_matching(spark, feed.source, feed.output)
    assert_same_rows(
        matches_df.select("prescription_id", "payment_id", "delay_days"),
        [(1, 1, 1), (1, 1, 0), (11, None, None)] * 2 + [(-1, None, 2)],
    )


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 2))
    feed.deliver(prescription=[(1, 0)], payment=[(1, 1, 1, 5)])
    streaming.stream_payment_matching(spark, feed.source, feed.output)
    local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    manifest_stats = [
        file.stat()
        for file in Path(local_dir).glob("StateStoreId*/workingDir*/MANIFEST-*")
    ]
    assert (
        manifest_stats
        and max(512 * stat.st_blocks - stat.st_size for stat in manifest_stats) < 2**20
    )


@pytest.mark.parametrize(
    "chosen, stores",
    [
        ({}, 3),
        ({"spark.sql.streaming.join.stateFormatVersion": "2"}, 9),
        (
            {"spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE_PROVIDER},
            9,
        ),
    ],
)
def test_joins_use_one_state_store_each_unless_overridden_on_first_run(
    spark, tmp_path, chosen, stores
):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 2))
    feed.deliver(prescription=[(1, 0)], payment=[(1, 2, 1, 5)])
    with settings(spark, {"spark.sql.shuffle.partitions": "1", **chosen}):
        streaming.stream_payment_matching(spark, feed.source, feed.output)
    feed.deliver(prescription=[(2, 0)], payment=[(2, 1, 1, 5)])
    matches_df = streaming.stream_payment_matching(spark, feed.source, feed.output)
    assert_same_rows(
        matches_df.select("prescription_id", "payment_id"), [(1, 2), (2, 1)]
    )
    state_dir = feed.output / "payment_matches/_checkpoint/state"
    assert len([*state_dir.rglob("2.changelog"), *state_dir.rglob("2.delta")]) == stores


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_with_no_input_files_returns_no_rows(spark, tmp_path, name):
    assert (
        getattr(streaming, name)(spark, IncrementalSource(tmp_path).source).collect()
        == []
    )


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    feed = IncrementalSource(tmp_path)
    feed.deliver(prescription_item=[(1, 1, 1, 100)])
    streaming.stream_prescription_balance(spark, feed.source, feed.output)
    feed.deliver(payment=[(1, 1, 1, 100)])
    os.utime(Path(feed.source, "payment.parquet/2.parquet"), (1, 1))
    balances_df = streaming.stream_prescription_balance(spark, feed.source, feed.output)
    assert to_tuples(balances_df.select("standing")) == [("settled",)]


def test_late_bookings_retract_cancellation_alert(spark, tmp_path):
    feed = IncrementalSource(tmp_path, calendar=make_calendar_rows("2024-01-01", 1))

    def ingest_and_count_alerts(appointment_ids, status):
        feed.deliver(
            appointment=[
                (n, None, None, 1, 0, *[None] * 4, status) for n in appointment_ids
            ]
        )
        streaming.stream_cancellation_alerts(spark, feed.source, feed.output)
        return Table(spark, feed.output / "cancellation_alerts").read().count()

    assert ingest_and_count_alerts(range(3), "Cancelado") == 0
    assert ingest_and_count_alerts(range(3, 10), "Atendido") == 7
    assert ingest_and_count_alerts([10], None) == 0


def test_late_visit_merges_two_sessions(spark, tmp_path):
    feed = IncrementalSource(
        tmp_path,
        calendar=make_calendar_rows("2024-01-01", 2),
        doctor_specialty=[(1, 9), (2, 9)],
    )

    def ingest_and_get_sessions(*visits):
        columns = (
            "appointment_id",
            "doctor_specialty_id",
            "attended_date_id",
            "attended_time",
        )
        feed.deliver(
            appointment=[dict(zip(columns, row), status="Atendido") for row in visits]
        )
        streaming.stream_doctor_sessions(spark, feed.source, feed.output)
        return to_tuples(
            read_sessions(spark, feed.source, feed.output).select("visits")
        )

    assert ingest_and_get_sessions(
        (1, 1, 0, "23:00:00+00"), (2, 1, 1, "01:00:00+00")
    ) == [(1,), (1,)]
    assert ingest_and_get_sessions((3, 2, 0, "21:00:00-03")) == [(3,)]


def test_late_messages_are_written_to_side_output_exactly_once(spark, tmp_path):
    feed = IncrementalSource(tmp_path)
    on_time_message = message(
        1, None, None, sent="2025-03-10 02:30:00", changed="2025-03-09 02:30:00"
    )
    late_message = message(
        2, None, None, sent="2025-03-10 02:30:01", changed="2025-03-09 02:30:00"
    )
    for _ in range(2):
        feed.deliver(intake=[on_time_message, late_message, late_message])
        counts_df = streaming.stream_intake_hourly(spark, feed.source, feed.output)
    assert to_tuples(counts_df.select("on_time", "late")) == [(1, 1)]
    side_output_df = spark.read.parquet(f"{feed.output}/late_messages")
    assert_same_rows(side_output_df.select("message_id"), [(2,)])
