"""Test edge cases of the analytics and data quality queries on small, hand-checkable datasets."""

import datetime

from clinilake import Warehouse, analytics, quality
from clinilake.analytics import medications
from clinilake.quality import identity
from tests.support.building import make_booking, make_calendar_rows
from tests.support.comparing import assert_matches_sql, assert_same_rows, to_tuples

DAYS = make_calendar_rows("2024-01-01", 400)


def test_only_attended_booking_ends_no_show_streak(spark, warehouse):
    statuses = ["Ausente", "Cancelado", "AUSENTE", "ATENDIDO", "ausente", "Atendido"]
    bookings = [
        make_booking(n, 30 * n, status)
        for n, status in enumerate(statuses + ["Ausente"] * 3)
    ]
    result_df = analytics.no_show_streaks(
        spark, warehouse(calendar=DAYS, appointment=bookings)
    )
    streaks_df = result_df.select("first_appointment_id", "no_shows", "still_open")
    assert_same_rows(streaks_df, [(0, 3, False), (6, 3, True)])


def test_episode_splits_on_gap_over_thirty_days_and_counts_prescription_once(
    spark, warehouse
):
    bookings = [
        make_booking(n, day, prescription_id=1) for n, day in enumerate([0, 30, 61])
    ]
    source = warehouse(
        calendar=DAYS, appointment=bookings, prescription_item=[(1, 1, 1, 70)]
    )
    episodes_df = analytics.care_episodes(spark, source).select(
        "episode_no", "visits", "cost"
    )
    assert_same_rows(episodes_df, [(1, 2, 70), (2, 1, 70)])


def test_bookings_overlap_across_midnight_but_not_a_full_slot_apart(spark, warehouse):
    bookings = [
        make_booking(1, 0, scheduled_time="23:55:00+00"),
        make_booking(2, 0, None, scheduled_time="21:04:59-03", facility_id=2),
        make_booking(3, 1, scheduled_time="00:05:00+00", facility_id=None),
        make_booking(4, 0, "Cancelado", scheduled_time="23:55:00+00"),
    ]
    source = warehouse(
        calendar=DAYS, appointment=bookings, doctor_specialty=[(1, 9, 1)]
    )
    result_df = analytics.overlapping_bookings(spark, source)
    counts_df = result_df.select("appointment_id", "collisions", "elsewhere")
    assert_same_rows(counts_df, [(1, 1, 1), (2, 2, 1), (3, 1, 0)])


def test_offsetting_allocations_give_zero_cost_and_null_rate(spark, warehouse):
    booking_counts, costs = [10, 5, 30], [1, 1, -9]
    prescription_ids = [
        prescription
        for prescription, count in enumerate(booking_counts)
        for _ in range(count)
    ]
    source = warehouse(
        prescription=[(0,), (1,), (2,)],
        prescription_item=[(n, n, 1, cost) for n, cost in enumerate(costs)],
        appointment=[
            make_booking(
                n,
                0,
                prescription_id=p,
                doctor_specialty_id=int(prescription_ids.index(p) == n),
            )
            for n, p in enumerate(prescription_ids)
        ],
        doctor_specialty=[(1, 9, 1)],
        specialty=[(1, "Cardio")],
    )
    result_df = analytics.allocated_recovery_by_specialty(spark, source)
    assert ("Cardio", 0.0, 0.0, None) in to_tuples(result_df)


def test_price_index_tracks_prices_not_volume(spark, warehouse):
    items = [(0, 1, 100), (0, 2, 50), *[(70, 1, 110)] * 9, (70, 3, 999), (100, 2, 500)]
    source = warehouse(
        calendar=DAYS,
        prescription=[(day, day) for day in (0, 70, 100)],
        prescription_item=[(n, *item) for n, item in enumerate(items)],
    )
    price_index_df = analytics.medication_price_index(spark, source).orderBy(
        "month_start"
    )
    assert [
        (row.matched, round(row.price_index, 9)) for row in price_index_df.collect()
    ] == [
        (0, 100),
        (1, 110),
        (0, 110),
    ]


def test_frequent_itemsets_handle_prescription_with_every_medication(spark, warehouse):
    base_items = [
        (5 * medication + n, medication) for medication in range(1000) for n in range(4)
    ]
    paired_items = [
        (prescription, medication + 1000) for prescription, medication in base_items
    ]
    outlier_items = [(-1, medication) for medication in range(2400)]
    items = [
        (n, *item) for n, item in enumerate(base_items + paired_items + outlier_items)
    ]
    result_df = analytics.frequent_medication_sets(
        spark, warehouse(prescription_item=items)
    )
    expected = [(f"{medication},{medication + 1000}", 5) for medication in range(1000)]
    assert_same_rows(result_df.select("medication_ids", "prescriptions"), expected)


def test_receivables_aging_uses_as_of_date(spark, warehouse):
    source = warehouse(
        calendar=DAYS,
        patient=[{"patient_id": 1, "has_coverage": True}],
        appointment=[make_booking(1, 0, prescription_id=1)],
        prescription=[(1, 0)],
        prescription_item=[(1, 1, 1, 100)],
        payment=[(1, 1, 30, 10), (2, 1, 31, 20), (3, 1, None, -5)],
    )

    def get_aging_rows(month, day):
        as_of = datetime.date(2024, month, day)
        return to_tuples(analytics.receivables_aging(spark, source, as_of=as_of))

    assert get_aging_rows(1, 31) == [(1, "0-30", 1, 95, 30)]
    assert get_aging_rows(2, 1) == [(1, "31-90", 1, 75, 31)]


def test_early_refills_match_sql_with_zero_long_prescription_threshold(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(medications, "LONG_PRESCRIPTION", 0)
    assert_matches_sql(
        analytics.early_refills(spark, awkward), analytics.early_refills, awkward
    )


def test_duplicate_pairs_match_sql_with_minimum_tile_size(spark, awkward, monkeypatch):
    monkeypatch.setattr(identity, "RECORDS_PER_TILE", 1)
    query = quality.duplicate_patient_pairs
    assert_matches_sql(query(spark, awkward), query, awkward)


def test_duplicate_pairs_preserve_row_multiplicity_and_skip_incomplete_records(
    spark, warehouse
):
    # All names and document numbers are synthetic.
    patients = [
        *[(1, None, "Ana", "Paz", 0)] * 2,
        (2, None, "ana ", "PAZ", 0),
        (3, None, "Anna", "Paz", 0),
        (4, None, "Ana", "Paz", 1),
        (5, None, "Ana", "Pas", 1),
        (6, None, None, "Paz", 1),
        (7, None, "Ana", " ", 1),
        (8, None, "Ana", "Paz", None),
        (None, None, "Ana", "Paz", 1),
    ]
    pairs_df = quality.duplicate_patient_pairs(
        spark, warehouse(calendar=DAYS, patient=patients)
    )
    expected = [(1, 2, 0)] * 4 + [(1, 3, 1)] * 2 + [(2, 3, 1), (4, 5, 1)]
    assert_same_rows(pairs_df.drop("born_on"), expected)


def test_identity_clusters_link_name_and_document_matches_transitively(
    spark, warehouse, tmp_path
):
    # All names and document numbers are synthetic.
    patients = [
        (500, None, "Ana", "Paz", 0),
        (300, None, " ANNA", "paz ", 0),
        (309, None, "Anna", "Paz", 7),
        (100, None, "Anna", "Pas", 7),
        (310, None, "Anna", "Paz", 8),
        (501, None, "Ana", " ", 0),
    ]
    bookings = [
        make_booking(n, 0, patient_id=patient_id)
        for n, patient_id in enumerate([500, 310, 999, None])
    ]
    source = warehouse(calendar=DAYS, patient=patients, appointment=bookings)
    result_df = quality.patient_identity_clusters(spark, source)
    cluster_rows = [(patient_id, 100, 4) for patient_id in (100, 300, 309, 500)]
    assert_same_rows(result_df, [*cluster_rows, (310, 310, 1), (501, 501, 1)])

    quality.merge_duplicate_patients(spark, source, tmp_path)
    merged_warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        merged_warehouse["patient"].select("patient_id"), [(100,), (310,), (501,)]
    )
    appointments_df = merged_warehouse["appointment"].select(
        "appointment_id", "patient_id"
    )
    assert_same_rows(appointments_df, enumerate([100, 310, 999, None]))
