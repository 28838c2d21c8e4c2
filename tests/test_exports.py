import csv
import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinilake import Table, Warehouse, exports, reports
from clinilake.exports.extracts import open_extract
from clinilake.schema import STORED_TABLES
from clinilake.sources.handover import publish_output
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.golden import GOLDEN, golden_with_upserts


def test_mart_reads_and_overwrites_single_month_partition(spark, warehouse, tmp_path):
    exports.appointment_mart(
        spark, warehouse(**golden_with_upserts(appointment=[(13,)])), tmp_path
    )
    updated_source = warehouse(**golden_with_upserts(facility=[(3, 2, "Renamed")]))
    result = exports.appointment_mart(
        spark, updated_source, tmp_path, months=["2023-02"]
    )
    facility_names = dict(to_tuples(result.select("appointment_id", "facility_name")))
    assert (len(facility_names), facility_names[10], facility_names[11]) == (
        13,
        "Outpost",
        "Renamed",
    )

    mart = Table(spark, tmp_path / "appointment_mart")
    assert to_tuples(mart.read(["undated"]).select("appointment_id")) == [(13,)]
    assert all("2023-02" in file for file in mart.read(["2023-02"]).inputFiles())


def test_mart_does_not_duplicate_booking_that_changes_partition(
    spark, warehouse, tmp_path
):
    exports.appointment_mart(spark, warehouse(**GOLDEN), tmp_path)
    # Booking 1 moves to February, 8 moves from February to April, and 11 gets a null date.
    updates = [
        (booking_id, 100, 1, 1, date_id)
        for booking_id, date_id in [(1, 7), (8, 8), (11, None)]
    ]
    updated_source = warehouse(**golden_with_upserts(appointment=updates))
    refreshed_df = exports.appointment_mart(
        spark, updated_source, tmp_path, months=["2023-02"]
    )
    assert_same_rows(refreshed_df, exports.appointment_mart(spark, updated_source))

    before, after = (
        Table(spark, tmp_path / "appointment_mart", version) for version in (1, 2)
    )
    assert_same_rows(
        after.read(["2023-02", "undated"]).select("appointment_id"), [(1,), (11,)]
    )
    assert after.data_folders(["2024-01"]) == before.data_folders(["2024-01"])


def test_claims_export_writes_json_lines_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    assert exports.export_open_claims(spark, warehouse(**GOLDEN), tmp_path).count() == 2
    updated_tables = golden_with_upserts(
        payment=[(5, 1, None, 50)], prescription_item=[(0, 3, None, None)]
    )
    exports.export_open_claims(spark, warehouse(**updated_tables), tmp_path)
    files = (tmp_path / "open_claims").rglob("*.json")
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {
            "prescription_id": 3,
            "patient_id": 100,
            "prescribed_on": "2024-01-10",
            "cost": 30,
            "paid": 0,
            "claim_lines": [
                {"item_id": 0, "medication_id": None, "price": None},
                {"item_id": 4, "medication_id": 3, "price": 30},
            ],
        }
    ]


def test_activity_export_writes_plain_csv_and_suppresses_small_counts(
    spark, awkward, tmp_path
):
    exports.suppressed_activity_export(spark, awkward, tmp_path, min_patients=2)
    result = exports.suppressed_activity_export(spark, awkward, tmp_path)
    records = []
    for file in (tmp_path / "activity").rglob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == result.columns and "patient_id" not in header
        records += rows
    assert {tuple(row[4:6]) for row in records if row[6] == "true"} == {("", "")}
    assert min(int(row[4]) for row in records if row[6] == "false") == 5
    specialty_names = [
        (name or "",) for (name,) in to_tuples(result.select("specialty_name"))
    ]
    assert_same_rows([(row[1],) for row in records], specialty_names)


def test_publish_output_archives_previous_runs_and_rejects_unmanaged_directories(
    spark, tmp_path
):
    def make_writer(text: str):
        def write(output_dir: str) -> None:
            Path(output_dir).mkdir(parents=True)
            Path(output_dir, "data.txt").write_text(text)
            if text == "half":
                raise RuntimeError("disk full")

        return write

    for text in ("first", "second"):
        publish_output(spark, str(tmp_path), "out", make_writer(text))
    with pytest.raises(RuntimeError):
        publish_output(spark, str(tmp_path), "out", make_writer("half"))
    assert [file.read_text() for file in (tmp_path / "out").rglob("*.txt")] == [
        "second"
    ]
    history = {file.read_text() for file in (tmp_path / "_history").rglob("*.txt")}
    assert history == {"first", "half"}

    (tmp_path / "foreign").mkdir()
    with pytest.raises(FileExistsError):
        publish_output(spark, str(tmp_path), "foreign", make_writer("third"))


def test_pseudonymization_masks_pii_and_preserves_report_results(
    spark, warehouse, tmp_path
):
    boundary_ids = [0, -1, 2**63 - 1, -(2**63)]
    similar_patients = [
        (patient_id, 1, "Patient", "Other", 10, True) for patient_id in boundary_ids
    ]
    source = warehouse(
        **golden_with_upserts(patient=similar_patients, appointment=[(13, 10)])
    )

    def pseudonymize(secret: str) -> dict[int, tuple]:
        result = exports.pseudonymize_warehouse(spark, source, tmp_path, secret=secret)
        return {row[0]: row[1:] for row in to_tuples(result)}

    # Both secrets are dummy test values.
    first = pseudonymize("one secret")
    other = pseudonymize("another secret")
    rerun = pseudonymize("one secret")
    assert first == rerun and first[1][0] != other[1][0]
    assert first[1][2:] == (1980, 1, True) and first[2][2:] == (None, None, False)
    assert first[11] == (None,) * 5 and first[13][1:] == (None,) * 4
    assert first[13][0] not in (None, 10, first[1][1])

    output_dir = tmp_path / "pseudonymized"
    patients = to_tuples(pq.read_table(output_dir / "patient.parquet"))
    assert len({row[0] for row in patients} - {100, 200, 300, *boundary_ids}) == 7
    assert {row[2:5] for row in patients} == {(None, None, None)}
    assert not any(
        b"one secret" in f.read_bytes() for f in output_dir.rglob("*") if f.is_file()
    )
    assert_same_rows(
        Warehouse(spark, output_dir).verify()["payment"], GOLDEN["payment"]
    )
    for report in (reports.no_shows_by_specialty, reports.specialty_workload):
        assert to_tuples(report(spark, output_dir)) == to_tuples(report(spark, source))


def test_pseudonymization_does_not_leak_source_row_order(spark, warehouse, tmp_path):
    patients = [(1000 + n, n, "Patient", "Other", 10, True) for n in range(200)]
    bookings = [(n * 7 % 200, 1000 + n) for n in range(200)]
    ordered = {**GOLDEN, "patient": patients, "appointment": bookings}
    shuffled = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in ordered.items()
    }

    def pseudonymize_and_read(tables: dict) -> dict[str, list]:
        # The secret is a dummy test value.
        options = {"secret": "one secret", "min_patients": 1}
        exports.pseudonymize_warehouse(spark, warehouse(**tables), tmp_path, **options)
        paths = {name: tmp_path / f"pseudonymized/{name}.parquet" for name in tables}
        return {name: to_tuples(pq.read_table(path)) for name, path in paths.items()}

    output_tables = pseudonymize_and_read(ordered)
    assert output_tables == pseudonymize_and_read(shuffled)
    # Each patient's locality ID equals their row index in the source.
    assert (
        sum(index == row[1] for index, row in enumerate(output_tables["patient"])) < 10
    )


def collect_keys_by_table(extract: Warehouse) -> dict[str, list[int]]:
    keys_by_table = {
        name: sorted(row[0] for row in extract[name].collect())
        for name in STORED_TABLES
    }
    return {name: keys for name, keys in keys_by_table.items() if keys}


def test_facility_extract_contains_only_its_bookings_and_related_rows(
    spark, warehouse, tmp_path
):
    # Booking 13 references an unknown facility and a missing prescription that has a payment.
    orphan_bookings = [(13, 300, 9, 9, 99, 5, None, None, 9), (14,)]
    unused_facilities = [(-4, 1, "Idle")]
    source = warehouse(
        **golden_with_upserts(
            appointment=orphan_bookings, facility=unused_facilities, payment=[(5, 9, 6)]
        )
    )
    counts = to_tuples(exports.facility_extracts(spark, source, tmp_path))
    assert len(counts) == 55 and (-4, "payment", 0, None, None) in counts
    assert (2, "prescription_item", 3, 3, 6) in counts
    assert collect_keys_by_table(open_extract(spark, tmp_path, 2)) == {
        "facility": [2],
        "appointment": [2, 7, 8, 12],
        "patient": [100, 200, 300],
        "doctor_specialty": [2, 3],
        "specialty": [1, 2],
        "cancellation_reason": [1],
        "prescription": [2, 4],
        "prescription_item": [3, 5, 6],
        "medication": [1, 2],
        "payment": [3, 4],
        "calendar": [1, 3, 6, 7, 8, 9, 10],
    }
    assert collect_keys_by_table(open_extract(spark, tmp_path, -4)) == {
        "facility": [-4]
    }
    unassigned_keys = {
        "appointment": [13, 14],
        "patient": [300],
        "payment": [5],
        "calendar": [5, 6],
    }
    assert collect_keys_by_table(open_extract(spark, tmp_path, None)) == unassigned_keys

    extract_copy = shutil.copytree(
        tmp_path / "extracts/facility_2", tmp_path / "elsewhere"
    )
    tables = dict(Warehouse(spark, source))
    tables["appointment"] = tables["appointment"].filter("facility_id = 2")
    assert_same_rows(
        pq.read_table(extract_copy / "appointment.parquet"), tables["appointment"]
    )
    for report in (reports.specialty_spend_ytd, reports.attendance_by_wait):
        assert (
            to_tuples(report(spark, extract_copy))
            == to_tuples(report(spark, tables))
            != []
        )

    exports.facility_extracts(spark, warehouse(facility=[(7, 1, "New")]), tmp_path)
    dir_names = sorted(
        path.name for path in (tmp_path / "extracts").iterdir() if path.is_dir()
    )
    assert dir_names == ["facility_7", "unassigned"]
