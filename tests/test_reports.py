from datetime import date

import pytest
from pyspark.sql import functions as F

from clinilake import Table, Warehouse, reports
from clinilake.reports.publishing import STANDARD_REPORTS
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.faults import settings, stopping_at
from tests.support.golden import GOLDEN, golden_with_upserts

EXPECTED = {
    "no_shows_by_specialty": [
        ("Cardio", covered, 1, 33.33) for covered in (False, True, None)
    ],
    "monthly_demand": [
        (1, "Cardio", 5, None),
        (2, "Cardio", 0, 5),
        (4, "Cardio", 1, 0),
        (6, "Cardio", 0, 1),
        (1, "Pedia", 3, None),
        (2, "Pedia", 1, 3),
        (4, "Pedia", 1, 1),
        (6, "Pedia", 0, 1),
        (1, "Trauma", 0, None),
        (2, "Trauma", 0, 0),
        (4, "Trauma", 0, 0),
        (6, "Trauma", 0, 0),
    ],
    "covered_appointments": [(6,)],
    "attendance_by_wait": [
        ("0-7 días", 4, 2, 50.0),
        ("15-30 días", 2, 0, 0.0),
        ("8-14 días", 2, 1, 50.0),
        (">30 días", 2, 1, 50.0),
        ("Error registro", 1, 0, 0.0),
    ],
    "specialty_workload": [("Pedia", 5, 2, 1, 5.0), ("Cardio", 6, 2, 2, 3.0)],
    "covered_patient_spend": [
        (100, 2023, 1, 150, 150, 150.0),
        (100, 2023, 4, 250, 400, 200.0),
        (100, 2024, 1, 30, 30, 30.0),
    ],
    "prescribing_by_specialty": [("Cardio", 3, 275, 56.701), ("Pedia", 3, 210, 43.299)],
    "reimbursement_delay": [
        (1, 150, 60, date(2023, 1, 8), date(2023, 2, 1), 24),
        (1, 150, 40, date(2023, 1, 8), date(2023, 4, 10), 92),
        (2, 125, 125, date(2023, 4, 10), date(2024, 1, 10), 275),
        (3, 30, None, date(2024, 1, 10), None, None),
        (4, 55, 20, date(2023, 1, 9), None, None),
    ],
    "monthly_cost_recovery": [
        (date(2023, 2, 1), 150, 190, 60, -40, -26.67, 500, 570, -70, -14.0),
        (date(2023, 4, 1), 150, 190, 40, -40, -26.67, 500, 570, -70, -14.0),
        (date(2024, 1, 1), 125, 150, 125, -25, -20.0, 500, 570, -70, -14.0),
        (None, 75, 40, 20, 35, 46.67, 500, 570, -70, -14.0),
    ],
    "specialty_spend_ytd": [
        ("Cardio", 2023, 1, 150, 150),
        ("Cardio", 2023, 4, 125, 275),
        ("Pedia", 2023, 1, 55, 55),
        ("Pedia", 2023, 4, 125, 180),
        ("Pedia", 2024, 1, 30, 30),
    ],
    "cancellations_by_reason": [("Personal", 2, 66.67), ("Schedule", 1, 33.33)],
    "cancellations_by_month": [
        (1, 2023, 1, 25.0, 3),
        (2, 2023, 2, 50.0, 3),
        (1, 2024, 1, 25.0, 1),
    ],
    "attendance_by_facility": [("Central", 3), ("Annex", 1)],
}


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_report_returns_hand_computed_rows_in_order(spark, warehouse, name):
    assert (
        to_tuples(STANDARD_REPORTS[name](spark, warehouse(**GOLDEN))) == EXPECTED[name]
    )


def test_reports_accept_dataframe_inputs(spark, warehouse):
    tables = dict(Warehouse(spark, warehouse(**GOLDEN)))
    tables["appointment"] = tables["appointment"].filter("facility_id = 2")
    assert to_tuples(reports.attendance_by_facility(spark, tables)) == [("Annex", 1)]


def test_incomplete_calendar_row_is_assigned_to_longest_wait_band(spark, warehouse):
    source = warehouse(**golden_with_upserts(calendar=[(1, None, 1, 2023)]))
    assert (">30 días", 7, 3, 42.86) in to_tuples(
        reports.attendance_by_wait(spark, source)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "report, calendar",
    [
        (reports.attendance_by_wait, [(7, 30, 2, 2023)]),
        (reports.reimbursement_delay, [(7, 30, 2, 2023)]),
        (reports.reimbursement_delay, [(2, 8, 1, 0)]),
        (reports.monthly_cost_recovery, [(7, 1, 13, 2023)]),
    ],
)
def test_report_raises_on_referenced_invalid_date(
    spark, warehouse, report, calendar, ansi
):
    source = warehouse(**golden_with_upserts(calendar=calendar))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="impossible date"):
            report(spark, source).collect()


@pytest.mark.parametrize("requested, scheduled", [(1, 2), (2, 1)])
def test_null_date_does_not_mask_invalid_date(spark, warehouse, requested, scheduled):
    booking = {
        "appointment_id": 1,
        "requested_date_id": requested,
        "scheduled_date_id": scheduled,
    }
    source = warehouse(
        calendar=[(1, 30, 2, 2023), (2, None, 1, 2023)], appointment=[booking]
    )
    with pytest.raises(Exception, match="impossible date"):
        reports.attendance_by_wait(spark, source).collect()


@pytest.mark.parametrize(
    "name", ["attendance_by_wait", "reimbursement_delay", "monthly_cost_recovery"]
)
def test_report_ignores_invalid_date_on_filtered_out_rows(spark, warehouse, name):
    tables = golden_with_upserts(
        calendar=[(11, 31, 13, 2023)],
        prescription=[(5, 11)],
        payment=[(5, 5, 11, 10)],
        appointment=[
            (13, None, None, None, 11, 11, 99),
            (14, None, None, None, 99, 11, 11),
        ],
    )
    # Whole-stage codegen defers column evaluation, which would mask a check that runs too early.
    with settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
        assert (
            to_tuples(STANDARD_REPORTS[name](spark, warehouse(**tables)))
            == EXPECTED[name]
        )


def test_specialty_without_doctors_sorts_first_with_null_ratio(spark, warehouse):
    source = warehouse(**golden_with_upserts(doctor_specialty=[(3, None, 2)]))
    assert to_tuples(reports.specialty_workload(spark, source))[0] == (
        "Pedia",
        5,
        2,
        0,
        None,
    )


def test_specialties_with_same_name_are_merged(spark, warehouse):
    source = warehouse(**golden_with_upserts(specialty=[(2, "Cardio")]))
    assert to_tuples(reports.specialty_workload(spark, source)) == [
        ("Cardio", 11, 4, 2, 5.5)
    ]


def test_percentages_are_null_when_total_is_zero(spark, warehouse):
    zero_price_items = [(*item[:3], 0) for item in GOLDEN["prescription_item"]]
    source = warehouse(**golden_with_upserts(prescription_item=zero_price_items))
    shares_df = reports.prescribing_by_specialty(spark, source).select("pct_of_spend")
    gaps_df = reports.monthly_cost_recovery(spark, source).select(
        "cost_gap_pct", "total_gap_pct"
    )
    assert set(to_tuples(shares_df)) == {(None,)} and set(to_tuples(gaps_df)) == {
        (None, None)
    }


def test_reconciliation_matches_each_report_total(spark, awkward):
    for row in reports.spend_reconciliation(spark, awkward).collect():
        report_df = STANDARD_REPORTS[row.report_name](spark, awkward)
        (amount_col,) = {"spend", "cost", "historical_cost"} & set(report_df.columns)
        assert row.reported_total == report_df.agg(F.sum(amount_col)).first()[0]
        assert row.reported_total == row.item_total - row.omitted + row.counted_again


def test_publish_isolates_failure_and_reruns_only_failed_report(
    spark, warehouse, tmp_path
):
    source = warehouse(**GOLDEN)
    with stopping_at("monthly_demand"):
        reports.publish_reports(spark, source, tmp_path)
    published_reports = {
        name for name in STANDARD_REPORTS if Table(spark, tmp_path / name).exists
    }
    assert published_reports == set(STANDARD_REPORTS) - {"monthly_demand"}

    reports.publish_reports(spark, source, tmp_path)
    for name in STANDARD_REPORTS:
        report_table = Table(spark, tmp_path / name)
        assert report_table.version == 1
        assert_same_rows(report_table.read(), EXPECTED[name])
