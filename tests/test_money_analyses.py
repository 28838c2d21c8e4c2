"""Tests for the spend and recovery analyses against hand-computed expected rows."""

from collections import Counter
from datetime import date
from itertools import combinations

from clinilake import analytics
from tests.support.building import make_booking, make_calendar_rows
from tests.support.comparing import assert_same_rows

# Day 0 is 1 January 2024. February begins on day 31, April on 91, October on 274, 2025 on 366.
DAYS = make_calendar_rows("2024-01-01", 400)


def add_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def explode_baskets(*baskets) -> list[tuple]:
    return add_row_ids(
        *[(n, item) for n, basket in enumerate(baskets) for item in basket]
    )


def test_spend_rollup_aggregates_every_level(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        medication=[(1, "A", 7)],
        prescription=[(1, 90), (2, 91), (3, None)],
        prescription_item=add_row_ids(
            (1, 1, 5), (1, None, 3), (2, 1, None), (3, 1, 99)
        ),
    )
    assert_same_rows(
        analytics.spend_rollup(spark, source),
        [
            ("medication", 2024, 1, 3, 1, 1, 5, 7),
            ("medication", 2024, 1, 3, None, 1, 3, None),
            ("medication", 2024, 2, 4, 1, 1, None, 7),
            ("month", 2024, 1, 3, None, 2, 8, 7),
            ("month", 2024, 2, 4, None, 1, None, 7),
            ("quarter", 2024, 1, None, None, 2, 8, 7),
            ("quarter", 2024, 2, None, None, 1, None, 7),
            ("year", 2024, None, None, None, 3, 8, 14),
            ("total", None, None, None, None, 3, 8, 14),
        ],
    )


def test_abc_class_boundaries_are_exactly_80_and_95_percent(spark, warehouse):
    prices = [(2, 40), (1, 40), (3, 15), (4, 5), (4, -9), (9, 1000)]
    items = add_row_ids(*[(None, *line) for line in prices])
    source = warehouse(medication=[(n,) for n in range(1, 6)], prescription_item=items)
    assert_same_rows(
        analytics.medication_abc_classes(spark, source),
        [
            (1, 40, 0.4, "A"),
            (2, 40, 0.8, "A"),
            (3, 15, 0.95, "B"),
            (4, 5, 1.0, "C"),
            (5, 0, 1.0, "C"),
        ],
    )


def test_first_decile_contains_two_of_eleven_patients(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        prescription=[(n, 0) for n in range(12)],
        prescription_item=[(n, n, 1, n) for n in range(12)],
        appointment=[
            make_booking(n, 0, patient_id=n % 12, prescription_id=n % 12)
            for n in range(24)
        ],
    )
    other_deciles = [
        (2024, 11 - spend, 1, spend, spend, spend / 66) for spend in range(1, 10)
    ]
    expected = [(2024, 1, 2, 21, 10, 21 / 66), *other_deciles]
    assert_same_rows(analytics.patient_spend_deciles(spark, source), expected)


def test_recovery_triangle_fills_missing_lags_up_to_cutoff_date(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        prescription=[(1, 274), (2, 365), (3, 366)],
        prescription_item=add_row_ids((1, 1, 100), (3, 1, 5)),
        payment=add_row_ids((1, 0, 10), (1, 365, 50), (1, 365, -20), (1, 366, 60)),
    )
    october_rows = [(0, 100, 10, 10, 0.1), (1, 100, 0, 10, 0.1), (2, 100, 30, 40, 0.4)]
    assert_same_rows(
        analytics.recovery_triangle(spark, source),
        [
            *[(date(2024, 10, 1), *row) for row in october_rows],
            (date(2024, 12, 1), 0, 0, 0, 0, None),
        ],
    )


def test_unpaid_prescriptions_are_censored_at_cutoff_date(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        prescription=[(1, 10), (2, 10), (3, 10), (4, 360), (5, 361)],
        payment=add_row_ids(
            (1, 5, 1), (2, 11, 0), (2, 15, 1), (2, 99, 1), (3, 30, 1), (4, 366, 1)
        ),
    )
    expected = [
        (2024, 0, 5, 1, 0.8),
        (2024, 5, 3, 1, 0.8 * 2 / 3),
        (2024, 20, 1, 1, 0.0),
    ]
    assert_same_rows(analytics.time_to_payment_curve(spark, source), expected)


def test_delay_quantiles_include_negative_and_duplicate_delays(spark, warehouse):
    payments = add_row_ids(*[(1, day, 0) for day in (5, 12, 12, 30, 31)], (9, 12, 1))
    source = warehouse(calendar=DAYS, prescription=[(1, 10)], payment=payments)
    assert_same_rows(
        analytics.approx_delay_quantiles(spark, source),
        [
            (date(2024, 1, 1), 4, 2, 20, 20),
            (date(2024, 2, 1), 1, 21, 21, 21),
            (None, 5, 2, 21, 21),
        ],
    )


def test_value_lost_reflects_price_inflation_during_payment_delay(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        prescription=[(1, 0), (2, 31)],
        prescription_item=add_row_ids((1, 1, 100), (2, 1, 125)),
        payment=add_row_ids((1, 1, 20), (1, 40, 80), (2, 40, 5), (2, 200, 120)),
    )
    expected = [(date(2024, 1, 1), 20, 20.0, 0.0), (date(2024, 2, 1), 85, 105.0, 20.0)]
    assert_same_rows(analytics.reimbursement_value_lost(spark, source), expected)


def test_large_baskets_below_min_support_are_pruned(spark, warehouse):
    items = explode_baskets(*[range(40)] * 3, range(100, 301), range(400, 601))
    assert analytics.frequent_medication_sets(
        spark, warehouse(prescription_item=items)
    ).isEmpty()


def test_itemset_counts_are_exact_for_many_large_baskets(spark, warehouse):
    shared_itemsets = [{1, 2, 3, 4}] * 5 + [{1, 2, 5}] * 3 + [{2, 5}] * 2
    baskets = [
        [*itemset, *range(1000 * n, 1000 * n + 900)]
        for n, itemset in enumerate(shared_itemsets, 1)
    ]
    counts = Counter(
        ",".join(map(str, subset))
        for itemset in shared_itemsets
        for size in (2, 3, 4)
        for subset in combinations(sorted(itemset), size)
    )
    source = warehouse(prescription_item=explode_baskets(*baskets))
    result_df = analytics.frequent_medication_sets(spark, source)
    expected = [(ids, count) for ids, count in counts.items() if count >= 5]
    assert len(expected) == 12
    assert_same_rows(result_df.select("medication_ids", "prescriptions"), expected)
