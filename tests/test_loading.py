"""Tests for the loading jobs: output tables, failure recovery and idempotency.

All intake lines here, including the corrupted ones, are synthetic test data.
"""

import datetime
import random
from pathlib import Path
from unittest import mock

import pytest

from clinilake import Table, Warehouse, loading, reports
from clinilake.loading import admission
from clinilake.schema import STORED_TABLES, TABLES
from tests.support.awkward import generate_edge_case_tables
from tests.support.building import make_calendar_rows, message, write_rows
from tests.support.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.faults import stopping_at
from tests.support.golden import GOLDEN, golden_with_upserts


def get_inserted_rows(spark, output, table):
    existing_keys = {row[0] for row in GOLDEN.get(table, ())}
    return sorted(
        row
        for row in to_tuples(Warehouse(spark, output)[table])
        if row[0] not in existing_keys
    )


def write_intake_messages(source, messages):
    write_rows(Path(source, "intake.parquet"), "intake", messages)


def test_load_enforces_key_constraints_and_resumes_after_failure(
    spark, warehouse, tmp_path
):
    intake = [
        message(1, "payment", "|50|1|10"),
        message(2, "prescription", "50|1"),
        message(3, "prescription", "050|2"),
        message(4, "payment", "90|51|1|10"),
        message(5, "payment", "|1|1|11"),
        message(5, "payment", "|1|1|11"),
        message(6, "patient", "400|9|A|B||t"),
        message(7, "appointment", "20|400||||||||||"),
        message(8, "doctor", "|No|Key"),
        message(9, "payment", "1|1|1|1"),
        message(10, "payment", "x"),
        message(11, "payment", "91|1|1|1", "update"),
    ]
    source = warehouse(**golden_with_upserts(intake=intake))
    with stopping_at("payment"):
        loading.load_warehouse(spark, source, tmp_path)
    assert len(Warehouse(spark, tmp_path)) == 0

    counts_df = loading.load_warehouse(spark, source, tmp_path)
    assert ("payment", 4, 1, 0, 1, 1, 2, 2, 6) in to_tuples(counts_df)
    assert {
        Table(spark, tmp_path / name).version for name in (*TABLES, "verdicts")
    } == {1}
    assert get_inserted_rows(spark, tmp_path, "payment") == [
        (91, 50, 1, 10),
        (92, 1, 1, 11),
    ]
    assert get_inserted_rows(spark, tmp_path, "prescription") == [(50, 1)]
    quarantine_df = Table(spark, tmp_path / "quarantine").read()
    assert dict(to_tuples(quarantine_df.select("raw_line", "verdict"))) == {
        "050|2": "repeated_keys",
        "90|51|1|10": "orphans",
        "400|9|A|B||t": "orphans",
        "20|400||||||||||": "orphans",
        "|No|Key": "null_keys",
        "1|1|1|1": "repeated_keys",
        "x": "misfits",
    }
    assert to_tuples(reports.covered_appointments(spark, tmp_path)) == [(6,)]


@pytest.mark.parametrize("job", [loading.load_warehouse, loading.validated_append])
def test_load_rejects_output_path_equal_to_source(spark, warehouse, job):
    source = warehouse()
    with pytest.raises(ValueError, match="must differ"):
        job(spark, source, f"{source}/")


def test_batches_are_appended_atomically_and_exactly_once_after_failure(
    spark, warehouse, tmp_path
):
    initial_messages = [
        message(1, "prescription", "50|1", batch=1),
        message(2, "payment", "|50|1|10", batch=1),
        message(3, "payment", "|1|1|20", batch=2),
        message(4, "payment", "|99|1|30", batch=2),
    ]
    new_messages = [
        message(5, "prescription", "|2", batch=3),
        message(6, "payment", "|1|2|40", batch=3),
        message(7, "payment", "4|1|1|50", batch=4),
        message(8, "payment", "|50|2|60", batch=5),
    ]
    source = warehouse(**golden_with_upserts(intake=initial_messages))
    loading.validated_append(spark, source, tmp_path)
    initial_folders = Table(spark, tmp_path / "payment").data_folders()
    write_intake_messages(source, initial_messages + new_messages)
    with stopping_at("payment"):
        loading.validated_append(spark, source, tmp_path)
    assert get_inserted_rows(spark, tmp_path, "prescription") == [(50, 1)]

    for _ in range(2):
        assert sorted(to_tuples(loading.validated_append(spark, source, tmp_path))) == [
            (1, 2, 0, 0, 0, True),
            (2, 2, 0, 0, 1, False),
            (3, 2, 0, 0, 0, True),
            (4, 1, 0, 1, 0, False),
            (5, 1, 0, 0, 1, False),
        ]
        assert get_inserted_rows(spark, tmp_path, "prescription") == [(50, 1), (51, 2)]
        assert get_inserted_rows(spark, tmp_path, "payment") == [
            (5, 50, 1, 10),
            (6, 1, 2, 40),
        ]
        quarantine_df = (
            Table(spark, tmp_path / "quarantine").read().select("message_id")
        )
        assert_same_rows(quarantine_df, [(3,), (4,), (7,), (8,)])
    assert Table(spark, tmp_path / "payment").data_folders()[:-1] == initial_folders


def test_incremental_append_matches_full_load_when_late_messages_invalidate_earlier_results(
    spark, warehouse, tmp_path
):
    initial_messages = [
        message(1, "specialty", "50|Split", batch=1),
        message(2, "prescription", "50|1", batch=2),
        message(3, "payment", "|1|1|10", batch=3),
    ]
    late_messages = [
        message(4, "specialty", "x", batch=1),
        message(5, "prescription_item", "|50|1|1", batch=4),
        # The first run assigned this key to the payment in batch 3.
        message(6, "payment", "5|1|1|20", batch=5),
    ]
    source = warehouse(**golden_with_upserts(intake=initial_messages))
    loading.validated_append(spark, source, tmp_path / "rerun")
    write_intake_messages(source, initial_messages + late_messages)
    for output in (tmp_path / "rerun", tmp_path / "fresh"):
        assert sorted(to_tuples(loading.validated_append(spark, source, output))) == [
            (1, 2, 1, 0, 0, False),
            (2, 1, 0, 0, 0, True),
            (3, 1, 0, 0, 0, True),
            (4, 1, 0, 0, 1, False),
            (5, 1, 0, 0, 0, True),
        ]
        inserted = {
            name: rows
            for name in GOLDEN
            if (rows := get_inserted_rows(spark, output, name))
        }
        assert inserted == {
            "prescription": [(50, 1)],
            "payment": [(5, 1, 1, 20), (6, 1, 1, 10)],
        }
        quarantine_df = Table(spark, output / "quarantine").read().select("message_id")
        assert_same_rows(quarantine_df, [(1,), (4,), (5,)])


def deliver(source, name: str, messages) -> Path:
    """Write a Parquet file to the intake directory, replacing any single-file intake."""
    intake_path = Path(source, "intake.parquet")
    if intake_path.is_file():
        intake_path.unlink()
    write_rows(intake_path / f"{name}.parquet", "intake", messages)
    return intake_path / f"{name}.parquet"


def test_incremental_append_processes_only_data_affected_by_new_files(
    spark, warehouse, tmp_path
):
    history = [
        message(100 + n, "prescription", f"{100 + n}|1", batch=n // 2)
        for n in range(200)
    ]
    source = warehouse(**GOLDEN)
    deliver(source, "old", [*history, message(500, "payment", "|1|1|5", batch=500)])
    loading.validated_append(spark, source, tmp_path)
    initial_folders = {
        name: Table(spark, tmp_path / name).data_folders() for name in STORED_TABLES
    }

    # One redelivered batch, one new batch, and a late message that takes over a key from batch 3.
    late_message = message(1, "prescription", "106|2", batch=600)
    deliver(
        source,
        "new 1",
        [*history[:2], late_message, message(501, "payment", "|1|1|6", batch=501)],
    )
    spies = {
        name: mock.Mock(wraps=getattr(admission, name))
        for name in ("inserts", "_judge")
    }
    with mock.patch.multiple(admission, **spies):
        result_df = loading.validated_append(spark, source, tmp_path)
    read_df, validated_df = (
        spy.call_args.args[0].select("message_id") for spy in spies.values()
    )
    assert_same_rows(read_df, [(1,), (100,), (101,), (501,)])
    assert_same_rows(validated_df, [(1,), (106,), (107,), (501,)])

    assert to_tuples(result_df.filter("NOT admitted")) == [(3, 2, 0, 1, 0, False)]
    assert get_inserted_rows(spark, tmp_path, "payment") == [(5, 1, 1, 5), (6, 1, 1, 6)]
    assert get_inserted_rows(spark, tmp_path, "prescription")[5:8] == [
        (105, 1),
        (106, 2),
        (108, 1),
    ]
    for name, folders in initial_folders.items():
        unchanged = folders[:1] if name == "prescription" else folders
        assert (
            Table(spark, tmp_path / name).data_folders()[: len(unchanged)] == unchanged
        )


def test_incremental_append_matches_full_load_with_out_of_order_and_deleted_files(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_tables()
    messages = random.Random(0).sample(tables["intake"], len(tables["intake"]))
    source = warehouse(**tables)
    rerun_dir = tmp_path / "rerun"

    def assert_matches_full_load(fresh_dir: Path) -> None:
        assert_same_rows(
            *(
                loading.validated_append(spark, source, output)
                for output in (rerun_dir, fresh_dir)
            )
        )
        for name in (*STORED_TABLES, "quarantine", "ledger"):
            assert_same_rows(
                *(
                    Table(spark, output / name).read()
                    for output in (rerun_dir, fresh_dir)
                )
            )

    deliver(source, "most", messages[60:])
    file_to_delete = deliver(source, "some", messages[30:60])
    loading.validated_append(spark, source, rerun_dir)
    deliver(source, "late", messages[:30])
    assert_matches_full_load(tmp_path / "grown")
    file_to_delete.unlink()
    assert_matches_full_load(tmp_path / "shrunk")
    assert len(Table(spark, rerun_dir / "ledger").labels) == 3


def test_assign_identity_fails_on_bigint_overflow(spark, warehouse):
    intake = [message(1, "specialty", "|a"), message(2, "specialty", "|b")]
    source = warehouse(specialty=[(2**63 - 2, "last but one")], intake=intake)
    with pytest.raises(Exception, match="bigint range"):
        loading.assign_identity(spark, source).collect()


def test_assign_identity_starts_at_one_when_all_keys_are_negative(spark, warehouse):
    source = warehouse(specialty=[(-5, "a")], intake=[message(1, "specialty", "|b")])
    assert to_tuples(loading.assign_identity(spark, source)) == [
        (1, "specialty", 1, False)
    ]


def test_build_calendar_preserves_existing_rows_and_is_idempotent(
    spark, warehouse, tmp_path
):
    existing_rows = [(7, 29, 2, 2024), (3, 29, 2, 2024), (9, 30, 2, 2024)]
    date_range = {
        "first_day": datetime.date(2024, 2, 28),
        "last_day": datetime.date(2024, 3, 1),
    }
    first_df = loading.build_calendar(
        spark, warehouse(calendar=existing_rows), tmp_path, **date_range
    )
    assert_same_rows(
        first_df.select("date_id", "is_new"), [(10, True), (3, False), (11, True)]
    )
    second_df = loading.build_calendar(spark, tmp_path, tmp_path, **date_range)
    assert_same_rows(
        second_df.select("date_id", "is_new"), [(10, False), (3, False), (11, False)]
    )
    expected = [*existing_rows, (10, 28, 2, 2024), (11, 1, 3, 2024)]
    assert_same_rows(Warehouse(spark, tmp_path)["calendar"], expected)


def test_every_message_is_conformed_or_quarantined(spark, awkward, tmp_path):
    loading.conform_table(spark, awkward, tmp_path)
    written_ids = [
        row
        for name in (*TABLES, "quarantine")
        for row in to_tuples(Table(spark, tmp_path / name).read().select("message_id"))
    ]
    assert_same_rows(
        written_ids, Warehouse(spark, awkward)["intake"].select("message_id").distinct()
    )


def test_write_warehouse_round_trips_and_overwrites_only_with_replace(
    spark, awkward, tmp_path
):
    first_result = to_tuples(
        loading.write_warehouse(spark, awkward, tmp_path, replace=False)
    )
    with pytest.raises(FileExistsError):
        loading.write_warehouse(spark, awkward, tmp_path, replace=False)
    assert_same_rows(loading.write_warehouse(spark, awkward, tmp_path), first_result)
    original = Warehouse(spark, awkward)
    copy = Warehouse(spark, tmp_path).verify()
    for name in STORED_TABLES:
        assert_same_rows(copy[name], original[name])


def test_csv_import_maps_columns_by_position_and_quarantines_invalid_rows(
    spark, tmp_path
):
    csv_by_table = {
        "patient": '1,,"Doe, J",""," 5",t\n2,,,,,maybe\n',
        "payment": "1,2,3,4\n2,2,3,1.5\n",
        "locality": "1,Centro,B1000\n",
    }
    for name in (*STORED_TABLES, "locality"):
        header = ",".join(f"Columna{n}" for n in range(len(TABLES[name].columns)))
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{csv_by_table.get(name, '')}")
    loading.import_csv_folder(spark, tmp_path, tmp_path / "out")
    imported = Warehouse(spark, tmp_path / "out").verify()
    assert to_tuples(imported["patient"]) == [(1, None, "Doe, J", "", 5, True)]
    assert to_tuples(imported["payment"]) == [(1, 2, 3, 4)]
    assert to_tuples(imported["locality"]) == [(1, "Centro", "B1000")]
    quarantine_df = Table(spark, tmp_path / "out/quarantine").read().drop("row")
    assert_same_rows(
        quarantine_df, [("patient", "has_coverage"), ("payment", "amount")]
    )


def test_merge_is_idempotent_and_preserves_table_on_failure(
    spark, awkward, warehouse, tmp_path
):
    merged = to_tuples(loading.merge_appointments(spark, awkward, tmp_path))
    with stopping_at("appointment"):
        loading.merge_appointments(spark, warehouse(**GOLDEN), tmp_path)
    tables = {**Warehouse(spark, awkward), **Warehouse(spark, tmp_path)}
    assert_same_rows(loading.merge_appointments(spark, tables, tmp_path), merged)


def test_deletes_remove_children_first_and_keep_referenced_parents(
    spark, warehouse, tmp_path
):
    requests = [
        ("patient", "300|||||"),
        ("appointment", "7|||||||||||"),
        ("prescription", "3|"),
        ("prescription_item", "4|||"),
        ("prescription", "5|"),
        ("payment", "99|||"),
    ]
    intake = [message(n, *request, "delete") for n, request in enumerate(requests)]
    outcomes_df = loading.restricted_deletes(
        spark, warehouse(**golden_with_upserts(intake=intake)), tmp_path
    )
    expected_skipped = [
        ("prescription", 3, "refused", 1),
        ("payment", 99, "missing", 0),
    ]
    assert_same_rows(outcomes_df.filter("outcome <> 'deleted'"), expected_skipped)
    remaining = Warehouse(spark, tmp_path)
    assert_same_rows(remaining["patient"], GOLDEN["patient"][:2])
    assert_same_rows(remaining["prescription"], GOLDEN["prescription"][:4])
    assert (
        remaining["appointment"].count(),
        remaining["prescription_item"].count(),
    ) == (11, 5)


def test_summary_rewrites_only_affected_partitions_and_resumes_after_failure(
    spark, warehouse, tmp_path
):
    def make_reschedule_message(message_id, appointment_id, date_id, sent, changed):
        line = f"{appointment_id}|||1|{date_id}|||||Ausente||"
        return message(
            message_id, "appointment", line, "update", sent=sent, changed=changed
        )

    def get_summary_table(version=None):
        return Table(spark, tmp_path / "monthly_summary", version)

    intake = [
        make_reschedule_message(1, 1, 100, sent="2025-01-05", changed="2025-01-04"),
        make_reschedule_message(2, 1, 40, sent="2025-02-05", changed="2025-01-01"),
        make_reschedule_message(3, 2, 41, sent="2025-02-06", changed="2025-02-06"),
    ]
    existing_rows = [
        (n, None, None, 1, date_id) for n, date_id in [(1, 0), (2, 40), (3, 70)]
    ]
    source = warehouse(
        calendar=make_calendar_rows("2024-01-01", 150),
        appointment=existing_rows,
        intake=intake,
    )
    with stopping_at("monthly_summary", after_commits=2):
        loading.refresh_monthly_summary(spark, source, tmp_path)
    assert_same_rows(
        get_summary_table().read().select("month", "no_shows"), [(2, 0), (3, 0), (4, 1)]
    )

    for _ in range(2):
        result_df = loading.refresh_monthly_summary(spark, source, tmp_path)
        assert_same_rows(
            result_df.select("month", "no_shows"), [(2, 1), (3, 0), (4, 1)]
        )
        assert get_summary_table().version == 3

    write_intake_messages(
        source,
        [
            *intake,
            make_reschedule_message(4, 1, 130, sent="2025-02-20", changed="2025-02-20"),
        ],
    )
    result_df = loading.refresh_monthly_summary(spark, source, tmp_path)
    assert_matches_sql(result_df, loading.refresh_monthly_summary, source)
    assert get_summary_table().data_folders(["2024-03"]) == get_summary_table(
        1
    ).data_folders(["2024-03"])
    assert get_summary_table().data_folders(["2024-02"]) == get_summary_table(
        3
    ).data_folders(["2024-02"])
