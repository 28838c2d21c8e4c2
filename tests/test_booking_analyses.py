"""Test the booking analyses against hand-computed rows, including boundary cases."""

from collections import Counter
from datetime import date, timedelta

import pytest

from clinilake import analytics
from tests.support.building import make_booking, make_calendar_rows
from tests.support.comparing import assert_same_rows, to_tuples

# Day 0 is Monday, 1 January 2024. February begins on day 31, March on 60, and 2025 on 366.
NETWORK_TABLES = {
    "calendar": make_calendar_rows("2024-01-01", 400),
    "specialty": [(1, "Cardio"), (2, "Pedia"), (3, "Cardio")],
    "doctor_specialty": [
        (1, 10, 1),
        (2, 20, 2),
        (3, 30, 3),
        (4, 40, 1),
        (5, 10, 1),
        (6, 60, 1),
    ],
    "facility": [(1, 7, "Central"), (2, None, "Annex")],
    "patient": [
        (1, 7, None, None, None, True),
        (2, 7),
        (3, None, None, None, None, False),
    ],
    "cancellation_reason": [(1, "b"), (2, "Z"), (3, None), (4, "b")],
}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs an analysis on (day, status[, column overrides]) bookings."""

    def run_analysis(analysis, *rows, **tables):
        bookings = [
            make_booking(n, *row[:2], **dict(*row[2:])) for n, row in enumerate(rows)
        ]
        return to_tuples(
            analysis(
                spark, warehouse(**{**NETWORK_TABLES, **tables}, appointment=bookings)
            )
        )

    return run_analysis


def test_no_show_rate_counts_only_attended_or_missed_bookings_and_keeps_null_groups(
    run,
):
    result = run(
        analytics.no_show_rates,
        (0, "Atendido"),
        (365, "ausente", {"doctor_specialty_id": 3}),
        (1, "AUSENTE"),
        (1, "ATENDIDO"),
        (1, "Ausente "),
        (366, "Atendido"),
        (999, "Ausente", {"patient_id": 9, "doctor_specialty_id": None}),
    )
    assert_same_rows(
        result,
        [
            ("Cardio", True, 2024, 1, 2, 2 / 3),
            ("Cardio", True, 2025, 1, 0, 0.0),
            (None, None, None, 0, 1, 1.0),
        ],
    )


def test_top_cancellation_reason_groups_by_name_and_breaks_ties_by_code_point(run):
    result = run(
        analytics.cancellation_rates,
        *[(0, "Cancelado", {"reason_id": reason}) for reason in (1, 2, 3, 3)],
        (30, "Atendido", {"reason_id": 1}),
        *[(31, "Cancelado", {"reason_id": reason}) for reason in (1, 2, 4)],
        (31, "Cancelado", {"facility_id": None}),
    )
    assert_same_rows(
        result,
        [
            (1, 2024, 1, 5, 4, 0.8, "Z", 1),
            (1, 2024, 2, 3, 3, 1.0, "b", 2),
            (None, 2024, 2, 1, 1, 1.0, None, 0),
        ],
    )


def test_rolling_no_show_rate_uses_28_day_window(run):
    result = run(
        analytics.rolling_no_show_rate, (0, "Ausente"), (1, "Atendido"), (30, "Ausente")
    )
    overlap_rows = [(1, day(n), 1, 1, 0.5) for n in range(1, 28)]
    boundary_rows = [(0, 0, 1, 1.0), (28, 1, 0, 0.0), (29, 0, 0, None), (30, 0, 1, 1.0)]
    assert_same_rows(
        result, overlap_rows + [(1, day(n), *counts) for n, *counts in boundary_rows]
    )


def test_weekday_and_hour_use_local_time(run):
    result = run(
        analytics.no_shows_by_weekday_hour,
        (0, "Atendido", {"scheduled_time": "12:00:00+00"}),
        (7, "Ausente", {"scheduled_time": "09:59:59-03"}),
        (0, "Ausente", {"scheduled_time": "02:59:59+00"}),
        (0, "Ausente", {"scheduled_time": "24:00:00-03"}),
    )
    assert_same_rows(result, [(1, 9, 1, 1, 0.5), (7, 23, 0, 1, 1.0)])


def test_return_visit_is_strictly_later_and_in_same_specialty(run):
    result = run(
        analytics.return_after_no_show,
        (5, "Ausente"),
        (5, "Atendido"),
        (6, "Atendido", {"doctor_specialty_id": 3}),
        (9, "Atendido", {"doctor_specialty_id": 4}),
        (9, "Atendido"),
        (8, "ausente"),
        (9, "Ausente"),
    )
    expected = [
        (0, 1, 1, day(5), 3, 4),
        (5, 1, 1, day(8), 3, 1),
        (6, 1, 1, day(9), None, None),
    ]
    assert_same_rows(result, expected)


def test_demand_trend_fills_missing_months_and_compares_year_over_year(run):
    result = run(
        analytics.demand_trend, (0, None), (30, "Cancelado"), *[(366, "Atendido")] * 3
    )
    months = [date(2024, month, 1) for month in range(3, 13)]
    zero_rows = [
        (name, month, 0, 0, None, None)
        for name in ("Cardio", "Pedia")
        for month in months
    ]
    assert_same_rows(
        result,
        [
            ("Cardio", day(0), 2, None, None, None),
            ("Cardio", day(31), 0, 2, None, None),
            ("Cardio", day(366), 3, 0, 2, 0.5),
            ("Pedia", day(0), 0, None, None, None),
            ("Pedia", day(31), 0, 0, None, None),
            ("Pedia", day(366), 0, 0, 0, None),
            *zero_rows,
        ],
    )


def test_cube_counts_distinct_patients_at_every_grouping_level(run):
    result = run(
        analytics.appointment_cube,
        (0, "Atendido"),
        (366, "Ausente"),
        (0, "Cancelado", {"patient_id": None}),
    )
    rows_per_level = Counter(row[0] for row in result)
    assert rows_per_level == {level: [3, 2, 2, 1][level % 4] for level in range(16)}
    assert_same_rows(
        [row for row in result if row[0] in (0, 13, 14, 15)],
        [
            (0, "Cardio", "Central", 2024, True, 1, 1, 0, 0, 1),
            (0, "Cardio", "Central", 2025, True, 1, 0, 1, 0, 1),
            (0, "Cardio", "Central", 2024, None, 1, 0, 0, 1, 0),
            (13, None, None, 2024, None, 2, 1, 0, 1, 1),
            (13, None, None, 2025, None, 1, 0, 1, 0, 1),
            (14, None, None, None, True, 2, 1, 1, 0, 1),
            (14, None, None, None, None, 1, 0, 0, 1, 0),
            (15, None, None, None, None, 3, 1, 1, 1, 1),
        ],
    )


def test_wait_percentiles_are_not_interpolated(run):
    waits = [-1, 0, 1, 2, 3, 4, 10, 10, 10, 20, 40]
    rows = [(50, None, {"requested_date_id": 50 - wait}) for wait in waits]
    result = run(analytics.wait_percentiles, *rows)
    assert_same_rows(result, [("Cardio", 2024, 10, 10.0, 4, 20, 40)])


def test_backlog_includes_request_date_and_excludes_scheduled_date(run):
    result = run(
        analytics.waiting_list_backlog,
        (3, None, {"requested_date_id": 0}),
        (4, "Ausente", {"requested_date_id": 2}),
        (7, "Atendido", {"requested_date_id": 6}),
        (9, "Cancelado", {"requested_date_id": 0}),
        (5, "Atendido", {"requested_date_id": 5}),
        (4, "Atendido", {"requested_date_id": 5}),
    )
    backlog = [(0, 1, 0.0), (1, 1, 1.0), (2, 2, 1.0), (3, 1, 1.0), (6, 1, 0.0)]
    assert_same_rows(result, [(1, day(n), *metrics) for n, *metrics in backlog])


def test_visit_is_late_after_more_than_1800_seconds(run):
    visits = [
        (0, "23:30:00-03"),
        (1, "02:30:01+00"),
        (0, "22:59:59-03"),
        (0, "23:00:00-03"),
        (0, ""),
    ]
    time_columns = [
        {
            "scheduled_time": "23:00:00-03",
            "attended_date_id": date_id,
            "attended_time": time,
        }
        for date_id, time in visits
    ]
    result = run(
        analytics.waiting_room_delay, *[(0, "Atendido", cols) for cols in time_columns]
    )
    assert_same_rows(result, [(1, 2024, 1, 4, 15.0, 1, 1)])


def test_equally_productive_doctors_share_a_rank(run):
    result = run(
        analytics.doctor_productivity,
        (0, "Atendido"),
        (0, "Atendido", {"doctor_specialty_id": 5, "patient_id": None}),
        *[
            (n // 2, "Atendido", {"doctor_specialty_id": 4, "patient_id": n})
            for n in range(4)
        ],
        (0, "Atendido", {"doctor_specialty_id": 6}),
        (1, "Ausente", {"doctor_specialty_id": 6}),
    )
    assert_same_rows(
        result,
        [
            (10, 1, 2024, 2, 1, 1, 2.0, 1),
            (40, 1, 2024, 4, 4, 2, 2.0, 1),
            (60, 1, 2024, 1, 1, 1, 1.0, 3),
        ],
    )


def test_cancelled_slot_refill_matches_on_doctor_and_timestamp(run):
    result = run(
        analytics.cancelled_slot_refills,
        *[
            (0, "Cancelado", {"scheduled_time": f"{hour}:00:00-03"})
            for hour in (10, 11, 12, 12)
        ],
        (0, "Atendido", {"scheduled_time": "13:00:00+00", "doctor_specialty_id": 5}),
        (0, None, {"scheduled_time": "11:00:00-03", "facility_id": 2}),
        (0, "Atendido", {"scheduled_time": "12:00:00-03", "doctor_specialty_id": 2}),
    )
    assert_same_rows(result, [(1, 2024, 1, 3, 2, 1, 2 / 3)])


def test_continuity_is_share_of_visit_pairs_with_same_doctor(run):
    visits = [(1, 1), (1, 5), (1, 4), (2, 4), (2, 4), (3, 1)]
    rows = [
        (0, "Atendido", {"patient_id": patient, "doctor_specialty_id": practice})
        for patient, practice in visits
    ]
    assert_same_rows(
        run(analytics.continuity_of_care, *rows), [(1, 2024, 2, 5, (1 / 3 + 1) / 2)]
    )


def test_turnover_compares_distinct_patients_year_over_year(run):
    visits = [(0, 1), (1, 1), (365, 2), (366, 1), (366, 3), (366, 9), (366, None)]
    rows = [
        (date_id, "Atendido", {"patient_id": patient}) for date_id, patient in visits
    ]
    expected = [(1, 2024, 2, 1, 0, 2, 0), (1, 2025, 3, 1, 1, 2, 1)]
    assert_same_rows(run(analytics.facility_patient_turnover, *rows), expected)


def test_cohort_retention_uses_calendar_months(run):
    visits = [(30, 1), (31, 1), (32, 1), (0, 2), (366, 2), (31, 3)]
    rows = [
        (date_id, "Atendido", {"patient_id": patient}) for date_id, patient in visits
    ]
    result = run(analytics.cohort_retention, *rows)
    january_cohort = [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 1, 2, 0.5),
        (day(0), 12, 1, 2, 0.5),
    ]
    assert_same_rows(result, [*january_cohort, (day(31), 0, 1, 1, 1.0)])


def test_specialty_transitions_allow_gap_of_at_most_90_days(run):
    visits = [(0, 1), (90, 2), (181, 1), (181, 2), (182, 2), (184, 1), (185, 3)]
    rows = [
        (date_id, "Atendido", {"doctor_specialty_id": practice})
        for date_id, practice in visits
    ]
    expected = [
        (1, 2, 2, 1, 45.0, 2 / 3),
        (1, 3, 1, 1, 1.0, 1 / 3),
        (2, 1, 1, 1, 2.0, 1.0),
    ]
    assert_same_rows(run(analytics.specialty_transitions, *rows), expected)


def test_locality_flows_keep_null_origin_and_destination(run):
    visits = [(1, 1), (1, 1), (2, 1), (1, 2), (3, 1), (9, 1), (1, 9)]
    rows = [
        (None, "Atendido", {"patient_id": patient, "facility_id": facility})
        for patient, facility in visits
    ]
    expected = [
        (7, 7, 3, 2, 0.75, 0.75),
        (7, None, 1, 1, 0.25, 1.0),
        (None, 7, 1, 1, 1.0, 0.25),
    ]
    assert_same_rows(run(analytics.locality_flows, *rows), expected)


def test_age_band_boundaries_match_labels(run):
    ages = [-1, 0, 14, 15, 39, 40, 64, 65, 110, 111]
    result = run(
        analytics.utilization_by_age,
        *[(date_id, "Atendido", {"patient_id": 14}) for date_id in (0, 1, 365, 366)],
        calendar=[
            *NETWORK_TABLES["calendar"],
            *[(1000 + age, 31, 12, 2024 - age) for age in ages],
        ],
        patient=[{"patient_id": age, "birth_date_id": 1000 + age} for age in ages],
    )
    no_visit_rows = [
        (band, None, 2, 0, 0, 0.0) for band in ("15-39", "40-64", "65+", "unknown")
    ]
    assert_same_rows(result, [("0-14", None, 2, 1, 3, 1.5), *no_visit_rows])
