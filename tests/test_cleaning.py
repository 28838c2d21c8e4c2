"""Test warehouse cleaning. All data quality issues here are synthetic."""

import pytest

from clinilake import Warehouse, quality, reports
from clinilake.quality import cleaning
from clinilake.schema import STORED_TABLES, TABLES
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.faults import NO_BROADCAST_SETTINGS, settings
from tests.support.golden import GOLDEN, golden_with_upserts

# A duplicate of the first date under another ID, an invalid date and two incomplete dates.
EDGE_CASE_DAYS = [
    (11, 1, 1, 2023),
    (12, 30, 2, 2023),
    (13, None, 1, 2023),
    (14, None, 1, 2023),
]


def test_each_issue_is_repaired_and_logged_once(spark, warehouse, tmp_path):
    bookings = [
        # Duplicates booking 5 only after its request date and status are normalized.
        (20, 100, 1, 1, 4, 99, 11, None, None, " ausente "),
        (21, 100, 1, 1, 12, None, 13, None, None, "\tAusente"),
        (22, 100, 1, 1, None, None, 13, None, None, "\tAusente"),
        (23, None, None, 3, 7, None, 7, None, None, "Cancelado"),
    ]
    payments = [
        (5, 1, 7, 60),
        (6, 4, None, 20),
        (7, 1, 13, 60),
        (8, 1, 14, 60),
        (9, 1, 12, 60),
    ]
    source = warehouse(
        **golden_with_upserts(
            calendar=EDGE_CASE_DAYS,
            appointment=bookings,
            payment=payments,
            prescription=[(1, 11)],
            patient=[(400, 1, "Patient", "Four", 12, True)],
        )
    )
    with pytest.raises(Exception, match="impossible date"):
        reports.reimbursement_delay(spark, source).collect()
    assert_same_rows(
        quality.clean_warehouse(spark, source, tmp_path),
        [
            ("appointment", 6, "status", "AUSENTE", "Ausente", None),
            ("appointment", 7, "status", "ausente", "Ausente", None),
            ("appointment", 12, "status", "ATENDIDO", "Atendido", None),
            ("appointment", 20, None, None, None, 5),
            ("appointment", 21, "scheduled_date_id", "12", None, None),
            ("patient", 400, "birth_date_id", "12", None, None),
            ("payment", 5, None, None, None, 1),
            ("payment", 9, "date_id", "12", None, None),
            ("prescription", 1, "date_id", "11", "1", None),
        ],
    )
    assert len(reports.reimbursement_delay(spark, tmp_path).collect()) == 9

    assert quality.clean_warehouse(
        spark, warehouse(calendar=EDGE_CASE_DAYS), tmp_path
    ).isEmpty()
    assert Warehouse(spark, tmp_path)["appointment"].isEmpty()


def test_output_matches_replayed_change_log_and_cleaning_is_idempotent(
    spark, awkward, tmp_path
):
    source = Warehouse(spark, awkward)
    original_fingerprint = source.fingerprint()
    tables = {
        name: {r[0]: r.asDict() for r in source[name].collect()}
        for name in STORED_TABLES
    }
    change_log = quality.clean_warehouse(spark, awkward, tmp_path)
    for table, key, column, _, new_value, kept_key in to_tuples(change_log):
        if kept_key is None:
            tables[table][key][column] = (
                new_value if column == "status" else new_value and int(new_value)
            )
        else:
            del tables[table][key]
    cleaned = Warehouse(spark, tmp_path).verify()
    for name, rows in tables.items():
        assert cleaned[name].columns == list(TABLES[name].columns)
        assert_same_rows(cleaned[name], rows.values())
    assert quality.clean_warehouse(spark, tmp_path).isEmpty()
    assert Warehouse(spark, awkward).fingerprint() == original_fingerprint


def test_deduplicates_thousands_of_duplicates_without_broadcast(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(cleaning, "BROADCAST_BYTES", -1)
    source = warehouse(
        calendar=GOLDEN["calendar"], payment=[(n, 1, 1, 5) for n in range(3000)]
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        change_log = quality.clean_warehouse(spark, source)
    assert_same_rows(
        change_log.select("row_key", "kept_key"), [(n, 0) for n in range(1, 3000)]
    )


def test_source_cannot_be_cleaned_in_place(spark, awkward):
    with pytest.raises(ValueError, match="must differ"):
        quality.clean_warehouse(spark, awkward, awkward)
