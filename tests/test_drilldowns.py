"""Test every drill-down against hand-computed rows for the golden warehouse."""

from datetime import date

import pytest

from clinilake import drilldowns
from tests.support.building import write_input_tables
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.golden import GOLDEN, golden_with_upserts


def golden_bookings(*ids: int) -> list[tuple]:
    return [(*row, None, None)[:12] for row in GOLDEN["appointment"] if row[0] in ids]


def id_name_pairs(**ids_by_name: list[int]) -> list[tuple]:
    return [(row_id, name) for name, ids in ids_by_name.items() for row_id in ids]


NEW_YEAR = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
APRIL = date(2023, 4, 10)
NEXT_YEAR = date(2024, 1, 10)
WAITS = [
    (9, -1, "Error registro"),
    (3, 0, "0-7 días"),
    (11, 0, "0-7 días"),
    (12, 0, "0-7 días"),
    (1, 7, "0-7 días"),
    (2, 8, "8-14 días"),
    (5, 14, "8-14 días"),
    (6, 15, "15-30 días"),
    (7, 30, "15-30 días"),
    (8, 31, ">30 días"),
    (4, 275, ">30 días"),
]
STATUSES = {
    "Atendido": 4,
    "ATENDIDO": 1,
    "Ausente": 1,
    "AUSENTE": 1,
    "ausente": 1,
    "Cancelado": 4,
}
PRACTICES = [(3, 5, 2, 0, 2), (1, 4, 1, 2, 1), (2, 2, 1, 1, 0), (None, 1, 0, 0, 1)]
GRID = [(practice, month) for practice in range(1, 6) for month in (1, 2, 4, 6)]
DEMAND = {(1, 1): 4, (2, 1): 1, (2, 4): 1, (3, 1): 3, (3, 2): 1, (3, 4): 1}

EXPECTED = {
    "statuses_in_use": [(status,) for status in STATUSES],
    "status_spellings": [(status, status.upper()) for status in STATUSES],
    "bookings_by_status": list(STATUSES.items()),
    "booking_totals": [(12, 4, 3, 4)],
    "facility_specialty_bookings": [
        (1, "Cardio", 5, 2, 2, 1),
        (1, "Pedia", 1, 1, 0, 0),
        (2, "Cardio", 1, 0, 1, 0),
        (2, "Pedia", 3, 1, 0, 1),
        (3, "Pedia", 1, 0, 0, 1),
    ],
    "facility_share_of_bookings": [(1, 6, 12), (2, 4, 12), (3, 2, 12)],
    "facility_attendance_rates": [(1, 6, 3, 50.0), (2, 4, 1, 25.0), (3, 2, 0, 0.0)],
    "facility_bookings_per_patient": [(1, 6, 2, 3.0), (2, 4, 3, 1.33), (3, 2, 1, 2.0)],
    "facility_monthly_bookings": [
        (1, 2023, 1, 4, None),
        (1, 2023, 4, 1, 4),
        (1, 2024, 1, 1, 1),
        (2, 2023, 1, 2, None),
        (2, 2023, 2, 1, 2),
        (2, 2023, 4, 1, 1),
        (3, 2023, 2, 1, None),
        (3, 2024, 1, 1, 1),
    ],
    "doctors_by_specialty": [("Cardio", 2), ("Pedia", 1), ("Trauma", 1)],
    "facility_demand_and_doctors": [
        (1, "Cardio", 5, 2),
        (1, "Pedia", 1, 1),
        (2, "Cardio", 1, 2),
        (2, "Pedia", 3, 1),
        (3, "Pedia", 1, 1),
    ],
    "practice_outcomes": PRACTICES,
    "busiest_practices": PRACTICES,
    "practice_workload": [(1, 10, 4), (2, 20, 2), (3, 20, 5), (4, 10, 0), (5, 30, 0)],
    "practice_months": GRID,
    "practice_monthly_demand": [(*cell, DEMAND.get(cell, 0)) for cell in GRID],
    "all_bookings": golden_bookings(*range(1, 13)),
    "cancelled_bookings": golden_bookings(8, 9, 10, 11),
    "missed_bookings": golden_bookings(5, 6, 7),
    "prescribing_bookings": golden_bookings(1, 2, 3, 4, 12),
    "claimable_bookings": [(1, 1, 100), (3, 2, 100), (4, 3, 100), (12, 2, 100)],
    "covered_patients": [(100, 1, "Patient", "One", 10, True)],
    "booking_facilities": id_name_pairs(
        Central=[1, 3, 4, 5, 6, 9], Annex=[2, 7, 8, 12], Outpost=[10, 11]
    ),
    "booking_specialties": id_name_pairs(
        Cardio=[1, 3, 5, 6, 7, 9], Pedia=[2, 4, 8, 10, 12]
    ),
    "booking_dates": [
        (1, NEW_YEAR, date(2023, 1, 8)),
        (2, NEW_YEAR, date(2023, 1, 9)),
        (3, APRIL, APRIL),
        (4, APRIL, NEXT_YEAR),
        (5, NEW_YEAR, date(2023, 1, 15)),
        (6, NEW_YEAR, date(2023, 1, 16)),
        (7, NEW_YEAR, date(2023, 1, 31)),
        (8, NEW_YEAR, FEBRUARY),
        (9, date(2023, 1, 9), date(2023, 1, 8)),
        (11, FEBRUARY, FEBRUARY),
        (12, APRIL, APRIL),
    ],
    "booking_waits": [row[:2] for row in WAITS],
    "booking_wait_bands": WAITS,
    "prescription_dates": [
        (1, date(2023, 1, 8)),
        (2, APRIL),
        (3, NEXT_YEAR),
        (4, date(2023, 1, 9)),
        (5, FEBRUARY),
    ],
    "prescription_payments": [
        (1, 1, 7, 60),
        (1, 2, 8, 40),
        (2, 3, 9, 125),
        (3, None, None, None),
        (4, 4, None, 20),
        (5, None, None, None),
    ],
    "prescription_payment_dates": [
        (1, 1, 60, FEBRUARY),
        (1, 2, 40, APRIL),
        (2, 3, 125, NEXT_YEAR),
        (3, None, None, None),
        (4, 4, 20, None),
        (5, None, None, None),
    ],
    "payment_months": [
        (1, FEBRUARY),
        (2, date(2023, 4, 1)),
        (3, date(2024, 1, 1)),
        (4, None),
    ],
    "cost_by_prescription": [(1, 150), (2, 125), (3, 30), (4, 55)],
    "cost_by_month": [(2023, 1, 2, 205), (2023, 4, 1, 125), (2024, 1, 1, 30)],
    "recovery_by_prescription": [
        (1, 150, 100, 2 / 3),
        (2, 125, 125, 1.0),
        (3, 30, 0, 0.0),
        (4, 55, 20, 4 / 11),
        (5, 0, 0, None),
    ],
    "price_gap_by_prescription": [
        (1, 150, 190, -40, -26.67),
        (2, 125, 150, -25, -20.0),
        (3, 30, None, None, None),
        (4, 45, 40, 5, 11.11),
    ],
    "claims_by_patient": [(100, 3, 305, 225)],
    "medication_mean_prices": [(1, 112.5), (2, 47.5), (3, 30.0), (None, 10.0)],
    "medication_spend_ytd": [
        (1, 2023, 1, 100, 100),
        (1, 2023, 4, 125, 225),
        (2, 2023, 1, 95, 95),
        (3, 2024, 1, 30, 30),
        (None, 2023, 1, 10, 10),
    ],
    "medication_mean_spend_ytd": [
        (1, 2023, 1, 100, 100.0),
        (1, 2023, 4, 125, 112.5),
        (2, 2023, 1, 95, 95.0),
        (3, 2024, 1, 30, 30.0),
        (None, 2023, 1, 10, 10.0),
    ],
}

# The drill-downs below need extra input rows to exercise their logic.
EXTRA_ROWS = {
    "appointment": [(n, 100, 1, 1, 7, None, None, 2, 1, "Cancelado") for n in (13, 14)],
    "doctor_specialty": [(0, 5, None), (6, None, 1)],
    "payment": [(0, 1, 10, -5), (5, None, 1, None)],
    "prescription_item": [(7, None, 3, None)],
}
EXPECTED_WITH_EXTRA_ROWS = {
    "facility_monthly_cancellations": [
        (1, 2023, 1, 1, 3),
        (1, 2023, 2, 2, 3),
        (2, 2023, 2, 1, 1),
        (3, 2023, 2, 1, 1),
        (3, 2024, 1, 1, 1),
    ],
    "facility_cancellation_reasons": [
        (1, "Personal", 1, 33.33),
        (1, "Schedule", 2, 66.67),
        (2, "Personal", 1, 100.0),
        (3, "Schedule", 1, 100.0),
    ],
    "staff_directory": [
        ("Cardio", 10, 1),
        ("Cardio", 10, 4),
        ("Cardio", 20, 2),
        ("Cardio", None, 6),
        ("Pedia", 20, 3),
        ("Trauma", 30, 5),
        (None, 5, 0),
    ],
    "specialty_items": [
        (1, 1, 1, 100, 3),
        (2, 1, 2, 50, 3),
        (3, 1, 1, 125, 1),
        (3, 2, 1, 125, 1),
        (4, 2, 3, 30, 1),
        (5, 2, 2, 45, 1),
        (6, 2, None, 10, 1),
    ],
    "payment_register": [
        (0, 1, -5, True),
        (1, 1, 60, False),
        (2, 1, 40, False),
        (3, 2, 125, False),
        (4, 4, 20, False),
        (5, None, None, None),
    ],
    "payments_in_date_order": [
        (0, 1, -5),
        (5, None, None),
        (1, 1, 60),
        (2, 1, 40),
        (3, 2, 125),
        (4, 4, 20),
    ],
    "medication_price_counts": [(1, 2, 2), (2, 2, 2), (3, 2, 1), (None, 1, 1)],
}
ORDERED_QUERIES = {"busiest_practices", "payments_in_date_order", "staff_directory"}


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> dict[str, tuple[str, list]]:
    cases_by_name = {}
    for extra_rows, expected in (
        ({}, EXPECTED),
        (EXTRA_ROWS, EXPECTED_WITH_EXTRA_ROWS),
    ):
        source = write_input_tables(
            tmp_path_factory.mktemp("golden"), golden_with_upserts(**extra_rows)
        )
        cases_by_name |= {name: (source, rows) for name, rows in expected.items()}
    return cases_by_name


@pytest.mark.parametrize("name", drilldowns.__all__)
def test_drilldown_returns_expected_rows(spark, cases, name):
    source, expected = cases[name]
    result = to_tuples(getattr(drilldowns, name)(spark, source))
    assert_same_rows(result, expected)
    assert name not in ORDERED_QUERIES or result == expected
