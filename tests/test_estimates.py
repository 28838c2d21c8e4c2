"""Test the iterative and approximate analyses against exact results."""

from collections import Counter
from itertools import combinations

import pytest

from clinilake import Table, analytics
from clinilake.analytics.reach import roll_up_patient_sketches
from tests.support.brute_force import exact_page_rank, ridge_adjusted_means
from tests.support.comparing import assert_same_rows, to_tuples, run_sql

VISITS_SQL = """
    SELECT *, try(make_date(year_no, month_no, day_no)) AS day
    FROM appointment JOIN calendar ON date_id = scheduled_date_id
    LEFT JOIN doctor_specialty USING (doctor_specialty_id)
    WHERE status = 'Atendido' AND patient_id IS NOT NULL AND day IS NOT NULL
"""


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large(data_dir):
    """Return a dataset path with enough patients to put the sketches in estimation mode."""
    return str(data_dir / "sf0.1")


def test_referral_rank_converges_to_exact_page_rank(spark, tables):
    sql = f"SELECT patient_id, day, doctor_id FROM ({VISITS_SQL}) ORDER BY 1, 2, appointment_id"
    visits = [row for row in to_tuples(run_sql(tables, sql)) if row[2] is not None]
    edges = [
        (prev[2], curr[2], 1)
        for prev, curr in zip(visits, visits[1:])
        if prev[0] == curr[0] and prev[2] != curr[2] and (curr[1] - prev[1]).days <= 90
    ]
    outgoing = Counter(edge[0] for edge in edges)
    incoming = Counter(edge[1] for edge in edges)
    scores = exact_page_rank({visit[2] for visit in visits}, edges, 0.85)
    expected = [
        (doctor, incoming[doctor], outgoing[doctor], scores[doctor])
        for doctor in scores
    ]
    assert_same_rows(analytics.doctor_referral_rank(spark, tables), expected)


def test_adjusted_no_shows_converge_to_exact_ridge_solution(spark, tables):
    sql = """
        SELECT doctor_id, patient_id, count(*), count(*) FILTER (status <> 'Atendido')
        FROM appointment JOIN doctor_specialty USING (doctor_specialty_id)
        WHERE (status = 'Atendido' OR upper(status) = 'AUSENTE')
          AND doctor_id IS NOT NULL AND patient_id IS NOT NULL
        GROUP BY ALL
    """
    pair_counts = to_tuples(run_sql(tables, sql))
    expected = [
        (
            doctor,
            *[sum(row[i] for row in pair_counts if row[0] == doctor) for i in (2, 3)],
            rate,
        )
        for doctor, rate in ridge_adjusted_means(pair_counts, 10).items()
    ]
    assert_same_rows(analytics.adjusted_doctor_no_shows(spark, tables), expected)


@pytest.mark.parametrize("tables", ["large", "awkward"], indirect=True)
def test_approx_distinct_patients_is_within_tolerance_at_every_grain(
    spark, tables, tmp_path
):
    sql = f"""
        SELECT facility_id, year_no, month_no, count(*), count(DISTINCT patient_id)
        FROM ({VISITS_SQL}) WHERE facility_id IS NOT NULL
        GROUP BY ROLLUP (facility_id, year_no, month_no)
    """
    exact_counts = {row[:3]: row[3:] for row in to_tuples(run_sql(tables, sql))}
    result = to_tuples(analytics.approx_distinct_patients(spark, tables, tmp_path))
    assert len(result) == len(exact_counts)
    for grain, *group_key, visits, patients in result:
        exact_visits, exact_patients = exact_counts[tuple(group_key)]
        assert grain == ["month", "year", "facility", "total"][group_key.count(None)]
        assert visits == exact_visits
        assert patients == pytest.approx(exact_patients, rel=0.03, abs=2)
    sketches_df = Table(spark, tmp_path / "patient_sketches").read()
    assert_same_rows(roll_up_patient_sketches(sketches_df), result)


@pytest.mark.parametrize("tables", ["large", "awkward"], indirect=True)
def test_approx_facility_overlap_is_within_tolerance_for_every_pair(spark, tables):
    sql = """
        SELECT facility_id, list(DISTINCT patient_id) FROM appointment
        WHERE status = 'Atendido' AND facility_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1
    """
    patient_sets = {
        facility: set(patients)
        for facility, patients in to_tuples(run_sql(tables, sql))
    }
    result = to_tuples(analytics.approx_facility_overlap(spark, tables))
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(patient_sets), 2)
    )
    for a, b, union_size, overlap_size in result:
        tolerance = max(2, 0.04 * len(patient_sets[a] | patient_sets[b]))
        assert 0 <= overlap_size <= union_size
        assert union_size == pytest.approx(
            len(patient_sets[a] | patient_sets[b]), abs=tolerance
        )
        assert overlap_size == pytest.approx(
            len(patient_sets[a] & patient_sets[b]), abs=tolerance
        )


@pytest.mark.parametrize(
    "query",
    [
        analytics.doctor_referral_rank,
        analytics.adjusted_doctor_no_shows,
        analytics.approx_distinct_patients,
        analytics.approx_facility_overlap,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
