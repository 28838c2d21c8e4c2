"""Test data quality checks and audits against injected errors. All intake lines are synthetic."""

from datetime import date, datetime

import pytest

from clinilake import loading, quality
from tests.support.building import make_booking, make_calendar_rows, message
from tests.support.comparing import assert_same_rows, to_tuples

DAYS = make_calendar_rows("2024-01-01", 60)


@pytest.fixture
def planted(warehouse) -> str:
    """Build a warehouse with two null keys, two duplicate keys and four orphaned foreign keys."""
    return warehouse(
        prescription=[(7, None)],
        payment=[(1, 7), (2, 99), (3, None)],
        intake=[
            message(1, "prescription", "007|"),
            message(2, "prescription", "7|"),
            message(3, "prescription", "8|55"),
            message(3, "prescription", "8|55"),
            message(4, "payment", "|99||"),
            message(5, "payment", "4|98||"),
            message(6, "payment", "4|8||"),
            message(7, "doctor", "|A|B"),
            message(8, "prescription", "99|", "update"),
            message(9, "prescription", "98|x"),
        ],
    )


def test_not_null_check_counts_null_keys(spark, planted):
    rows = to_tuples(quality.check_not_null(spark, planted))
    expected = [
        ("doctor", "doctor_id", 1, 1),
        ("payment", "payment_id", 6, 1),
        ("prescription", "prescription_id", 4, 0),
    ]
    assert (
        len(rows) == 13 and sorted(row for row in rows if row[2:] != (0, 0)) == expected
    )


def test_primary_key_check_counts_duplicates_by_numeric_value(spark, planted):
    rows = to_tuples(quality.check_primary_keys(spark, planted))
    expected = [
        ("payment", "payment_id", 1, 1),
        ("prescription", "prescription_id", 1, 2),
    ]
    assert (
        len(rows) == 13 and sorted(row for row in rows if row[2:] != (0, 0)) == expected
    )


def test_foreign_key_check_counts_orphans_and_ignores_nulls(spark, planted):
    rows = to_tuples(quality.check_foreign_keys(spark, planted))
    expected = [
        ("payment", "prescription_id", "prescription", 3, 2),
        ("prescription", "date_id", "calendar", 1, 1),
    ]
    assert (
        len(rows) == 16 and sorted(row for row in rows if row[3:] != (0, 0)) == expected
    )


def test_rejects_report_first_reason_and_leftmost_invalid_column(spark, warehouse):
    expected_rejects = [
        ("Payment", None, "unknown_table", None),
        (None, "1|||", "unknown_table", None),
        ("payment", None, "null_line", None),
        ("payment", "", "field_count", None),
        ("payment", "x||||", "field_count", None),
        ("payment", "1| 2|x|", "bad_value", "prescription_id"),
        ("payment", "1|||2147483648", "bad_value", "amount"),
        ("payment", "1.0|||", "bad_value", "payment_id"),
        ("patient", "1|||||yes", "bad_value", "has_coverage"),
    ]
    intake = [
        message(n, table, line, "delete")
        for n, (table, line, *_) in enumerate(expected_rejects)
    ]
    valid_message = message(99, "payment", "|||-2147483648")
    result = loading.conform_rejects(
        spark, warehouse(intake=[*intake, intake[0], valid_message])
    )
    assert_same_rows(
        result.select("target_table", "raw_line", "reason", "column_name"),
        expected_rejects,
    )


def make_patient_update_message(
    message_id: int, patient_id: int, has_coverage: str, changed_at: str | None
) -> dict:
    return message(
        message_id,
        "patient",
        f"{patient_id}|||||{has_coverage}",
        "update",
        changed=changed_at,
    )


def test_consecutive_updates_with_same_coverage_merge_into_one_period(spark, warehouse):
    intake = [
        make_patient_update_message(1, 1, "t", "2024-01-02"),
        make_patient_update_message(2, 1, "t", "2024-01-05"),
        make_patient_update_message(3, 1, "f", "2024-01-05"),
        make_patient_update_message(4, 1, "", "2024-01-08"),
        make_patient_update_message(5, 1, "", "2024-01-07"),
        make_patient_update_message(6, 1, "t", None),
        make_patient_update_message(7, 3, "t", "2024-01-07"),
    ]
    patients = [{"patient_id": 1, "has_coverage": True}, (2,)]
    jan_5 = datetime(2024, 1, 5)
    jan_7 = datetime(2024, 1, 7)
    assert_same_rows(
        loading.patient_coverage_history(
            spark, warehouse(patient=patients, intake=intake)
        ),
        [
            (1, 1, True, None, jan_5),
            (1, 2, False, jan_5, jan_7),
            (1, 3, None, jan_7, None),
            (2, 1, None, None, None),
            (3, 1, True, jan_7, None),
        ],
    )


def test_coverage_update_takes_effect_on_its_change_date(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        patient=[{"patient_id": 1, "has_coverage": True}, (2,)],
        intake=[
            make_patient_update_message(1, 1, "", "2024-01-05 23:59:59"),
            make_patient_update_message(2, 2, "t", "2024-02-02"),
        ],
        appointment=[
            make_booking(1, 3),
            make_booking(2, 4),
            make_booking(3, 31, patient_id=2),
            make_booking(4, 32, patient_id=2),
            make_booking(5, 32, patient_id=9),
        ],
    )
    expected = [(2024, 1, 2, 1, 0, 1), (2024, 2, 2, 1, 1, 0)]
    assert_same_rows(loading.covered_visits_as_of(spark, source), expected)


def test_price_merge_applies_latest_price_and_revalues_all_line_items(spark, warehouse):
    source = warehouse(
        medication=[(1, "A", 10), (2, "B", 20), (3, "C", 30)],
        prescription_item=[(1, 1, 1, 5), (2, None, 1, None), (3, 1, 2, 5)],
        intake=[
            message(1, "medication", "1|Old|11", "update", changed="2025-01-02"),
            message(2, "medication", "1|New|14", "update", changed="2025-01-02"),
            message(3, "medication", "1|Undated|99", "update"),
            message(4, "medication", "2||", "update"),
            message(5, "medication", "3|C|1", "delete"),
            message(6, "medication", "4|D|40"),
        ],
    )
    assert_same_rows(
        loading.merge_medication_prices(spark, source),
        [
            (1, "New", 14, 10, 2, 8),
            (2, None, None, 20, 1, None),
            (3, "C", 30, 30, 0, 0),
            (4, "D", 40, None, 0, None),
        ],
    )


def test_calendar_audit_reports_problems_with_reference_counts(spark, warehouse):
    leap_days = [(1, 29, 2, 2024), (2, 29, 2, 2024), (3, 29, 2, 2023)]
    source = warehouse(
        calendar=[*leap_days, (4, 40, None, 1), (5, 1, 1, 0)],
        appointment=[(1, None, None, None, 2, 2, 2)],
        prescription=[(1, 3)],
        payment=[(1, 1, 3)],
        patient=[{"patient_id": 1, "birth_date_id": 4}],
    )
    assert_same_rows(
        quality.calendar_audit(spark, source),
        [
            (2, "repeated", 1, 3),
            (3, "impossible", None, 2),
            (4, "incomplete", None, 1),
            (5, "impossible", None, 0),
        ],
    )


def test_appointment_audit_counts_each_violation_type_separately(spark, warehouse):
    bookings = [
        make_booking(1, 0, attended_date_id=999),
        make_booking(2, 0, "Pendiente", requested_date_id=1),
        make_booking(3, 1, "ausente", requested_date_id=1),
        *[make_booking(n, 2) for n in (4, 5, 6)],
        make_booking(7, 3, "Cancelado"),
        make_booking(8, 3, "Cancelado", reason_id=1),
        make_booking(9, 4, "ATENDIDO", facility_id=None),
        make_booking(10, 4, " Ausente", facility_id=None),
        make_booking(11, 4, "\tAusente", facility_id=None),
    ]
    result = quality.appointment_audit(
        spark, warehouse(calendar=DAYS, appointment=bookings)
    )
    assert_same_rows(result, [(1, 8, 1, 1, 3, 1, 0, 2), (None, 3, 0, 0, 0, 0, 2, 0)])


def test_duplicate_payment_is_flagged_within_seven_days_but_not_eight(spark, warehouse):
    days_and_amounts = [
        (0, 50),
        (7, 50),
        (7, 50),
        (15, 50),
        (7, 51),
        (0, -5),
        (0, -5),
        (0, 0),
        (0, 0),
    ]
    payments = [(n, 1, day, amount) for n, (day, amount) in enumerate(days_and_amounts)]
    result = quality.duplicate_payments(
        spark, warehouse(calendar=DAYS, payment=payments)
    )
    jan_8 = date(2024, 1, 8)
    assert_same_rows(result, [(1, 1, 50, jan_8, 0, 7), (2, 1, 50, jan_8, 1, 0)])
