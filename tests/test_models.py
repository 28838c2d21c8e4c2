"""Tests for the models: holdout accuracy, data leakage and edge cases."""

import datetime
import math
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from clinilake import Warehouse, models
from clinilake.models.demand import forecast_network_demand
from clinilake.models.no_shows import plan_sessions
from clinilake.plans.dimensions import calendar_date
from tests.support.comparing import to_tuples, run_sql
from tests.support.faults import NO_BROADCAST_SETTINGS, settings
from tests.support.golden import GOLDEN

APPOINTMENTS_WITH_DATES_SQL = """
    SELECT *, try(make_date(year_no, month_no, day_no)) AS day
    FROM appointment JOIN calendar ON date_id = scheduled_date_id
    LEFT JOIN doctor_specialty USING (doctor_specialty_id)
"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def is_on_or_after(wh: Warehouse, column: str, cutoff_date: str):
    date_ids_df = (
        wh["calendar"].filter(calendar_date() >= cutoff_date).select("date_id")
    )
    return F.coalesce(
        F.col(column).isin([date_id for (date_id,) in to_tuples(date_ids_df)]),
        F.lit(False),
    )


@pytest.fixture(scope="module")
def risks(spark, sample):
    return (
        to_pandas(models.no_show_risk(spark, sample))
        .set_index("appointment_id")
        .sort_index()
    )


def test_no_show_risk_meets_holdout_auc_threshold_and_is_calibrated(risks):
    no_show_scores = risks.risk[risks.no_show].to_numpy()
    attended_scores = risks.risk[~risks.no_show].to_numpy()
    area_under_curve = (
        np.sign(no_show_scores[:, None] - attended_scores).mean() + 1
    ) / 2
    assert area_under_curve > 0.7
    assert risks.risk.mean() == pytest.approx(risks.no_show.mean(), abs=0.02)


def test_no_show_risk_does_not_leak_holdout_outcomes(spark, sample, risks):
    wh = Warehouse(spark, sample)
    is_holdout = is_on_or_after(wh, "scheduled_date_id", "2024-07-01")
    outcome_columns = (
        "attended_date_id",
        "attended_time",
        "reason_id",
        "prescription_id",
    )
    overrides = {name: F.when(~is_holdout, F.col(name)) for name in outcome_columns}
    overrides["status"] = F.when(is_holdout, "Ausente").otherwise(F.col("status"))
    masked_df = wh["appointment"].withColumns(overrides)
    rescored_df = models.no_show_risk(spark, {**wh, "appointment": masked_df})
    aligned_risks = to_pandas(rescored_df).set_index("appointment_id").loc[risks.index]
    assert np.allclose(aligned_risks.risk, risks.risk, atol=1e-9)


def test_no_show_risk_scores_all_edge_case_bookings(spark, awkward):
    query = f"""
        SELECT appointment_id, status <> 'Atendido' FROM ({APPOINTMENTS_WITH_DATES_SQL})
        WHERE day >= '2024-07-01' AND (status = 'Atendido' OR upper(status) = 'AUSENTE')
    """
    with settings(spark, NO_BROADCAST_SETTINGS):
        result = to_tuples(models.no_show_risk(spark, awkward))
    assert sorted(row[:2] for row in result) == sorted(
        to_tuples(run_sql(awkward, query))
    )
    assert all(0 <= risk <= 1 for _, _, risk in result)


@pytest.mark.parametrize("score_from, risk", [("2020-01-01", 0.5), ("2023-01-10", 0.0)])
def test_no_show_risk_is_constant_without_positive_training_examples(
    spark, warehouse, score_from, risk
):
    cutoff_date = datetime.date.fromisoformat(score_from)
    result = to_pandas(
        models.no_show_risk(spark, warehouse(**GOLDEN), score_from=cutoff_date)
    )
    assert set(result.risk) == {risk}


def test_overbooking_plan_rarely_exceeds_capacity_in_backtest(spark, sample):
    plan = to_pandas(
        models.overbooking_plan(spark, sample, as_of=datetime.date(2024, 3, 31))
    )
    query = f"""
        SELECT doctor_id, facility_id, day AS session_date,
               count(*) FILTER (upper(status) = 'AUSENTE') AS no_shows
        FROM ({APPOINTMENTS_WITH_DATES_SQL}) WHERE day <= '2024-12-31' GROUP BY ALL
    """
    backtest = plan[plan.extra_bookings > 0].merge(run_sql(sample, query).to_pandas())
    show_rate = 1 - backtest.expected_no_shows / backtest.booked
    extra_arrivals = np.random.default_rng(0).binomial(
        backtest.extra_bookings, show_rate
    )
    assert len(backtest) > 200
    assert (extra_arrivals > backtest.no_shows).mean() <= 0.1
    assert extra_arrivals.sum() > 0.25 * backtest.no_shows.sum()


def test_estimator_fits_on_all_training_rows_without_recomputing_a_shuffle(
    spark, warehouse
):
    original_fit = LogisticRegression.fit
    fit_patch = mock.patch.object(
        LogisticRegression, "fit", autospec=True, side_effect=original_fit
    )
    with settings(spark, NO_BROADCAST_SETTINGS), fit_patch as spy:
        models.overbooking_plan(spark, warehouse(**GOLDEN))
        _, training_df = spy.call_args.args
        assert (
            "Exchange"
            not in training_df._jdf.queryExecution().executedPlan().toString()
        )
    assert dict(to_tuples(training_df.groupBy("label").count())) == {0: 4, 1: 3}


def test_plan_sessions_maximizes_extra_bookings_within_risk_limit(spark):
    def overflow_probability(booked, risk, extra):
        def binomial_pmf(n, p):
            return np.array(
                [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
            )

        return binomial_pmf(booked + extra, 1 - risk)[booked + 1 :].sum()

    day = datetime.date(2025, 1, 1)
    sessions = [(1, 0.2), (12, 0.0), (12, 0.25), (40, 0.1), (100, 0.3)]
    sessions += [(1, 0.9), (2, 0.5), (3, 0.6), (4, 0.3), (4, 0.8), (6, 0.45)]
    rows = [
        (n, 1, day, risk)
        for n, (booked, risk) in enumerate(sessions)
        for _ in range(booked)
    ]
    scored_df = spark.createDataFrame(
        rows, ["doctor_id", "facility_id", "scheduled_on", "risk"]
    )
    for row in plan_sessions(scored_df, 0.1).collect():
        booked, risk = sessions[row.doctor_id]
        assert overflow_probability(booked, risk, row.extra_bookings) <= 0.1
        assert overflow_probability(booked, risk, row.extra_bookings + 1) > 0.09


def test_extra_bookings_are_uncapped_and_respect_explicit_capacity(spark):
    day = datetime.date(2025, 1, 1)
    rows = [
        (doctor, 1, day, risk) for doctor, risk in enumerate([0.8, 1.0, 0.0, 0.0])
    ] * 4
    scored_df = spark.createDataFrame(
        rows, ["doctor_id", "facility_id", "scheduled_on", "risk"]
    )
    capacity_rows = [(2, 1, day, 10), (3, 1, day, 2)]
    capacities_df = spark.createDataFrame(
        capacity_rows, [*scored_df.columns[:2], "session_date", "stated"]
    )
    plan_df = plan_sessions(scored_df, 0.1, capacities_df).select(
        "doctor_id", "capacity", "extra_bookings"
    )
    assert sorted(to_tuples(plan_df)) == [
        (0, 4, 9),
        (1, 4, None),
        (2, 10, 6),
        (3, 2, 0),
    ]


def test_payment_delay_beats_median_baseline_without_leakage(spark, sample):
    def predict_delays(source, **options):
        result = models.payment_delay_prediction(spark, source, **options)
        return to_pandas(result).set_index("prescription_id")

    result = predict_delays(sample)
    training = predict_delays(sample, predict_from=datetime.date(1900, 1, 1)).drop(
        result.index
    )
    median = training.delay_days.median()
    mae = (result.delay_days - result.predicted_days).abs().mean()
    assert mae < 0.75 * (result.delay_days - median).abs().mean()

    wh = Warehouse(spark, sample)
    payment_subset_df = wh["payment"].filter(
        ~F.col("prescription_id").isin(result.index[::2].tolist())
    )
    subset_result = predict_delays({**wh, "payment": payment_subset_df})
    assert len(subset_result) == len(result) // 2
    assert np.allclose(
        subset_result.predicted_days,
        result.predicted_days[subset_result.index],
        atol=1e-9,
    )


def test_demand_forecast_beats_recent_mean_baseline_without_leakage(spark, sample):
    result = to_pandas(models.demand_forecast(spark, sample))
    query = f"""
        SELECT facility_id, specialty_id, count(*) FILTER (day >= '2024-07-15') / 12 AS recent
        FROM ({APPOINTMENTS_WITH_DATES_SQL})
        WHERE day < '2024-10-07' AND facility_id IS NOT NULL AND specialty_id IS NOT NULL
        GROUP BY ALL
    """
    baseline = run_sql(sample, query).to_pandas()
    joined = result.merge(baseline)
    assert len(result) == len(joined) == 12 * len(baseline)
    squared_errors = (
        joined[["forecast", "recent"]].sub(joined.actual, axis=0) ** 2
    ).sum()
    assert squared_errors.forecast < squared_errors.recent
    assert joined.forecast.sum() == pytest.approx(joined.actual.sum(), rel=0.1)

    wh = Warehouse(spark, sample)
    history_df = wh["appointment"].filter(
        ~is_on_or_after(wh, "scheduled_date_id", "2024-10-07")
    )
    history_only_result = to_pandas(
        models.demand_forecast(spark, {**wh, "appointment": history_df})
    )
    assert history_only_result.actual.sum() == 0
    assert np.allclose(sorted(history_only_result.forecast), sorted(result.forecast))


def test_network_forecast_follows_prior_year_seasonality_and_is_flat_without_it():
    seasonal = {week: 200 if -52 <= week < -30 else 100 for week in range(-70, 0)}
    assert forecast_network_demand(seasonal, 12)[2:] == [200.0] * 10
    assert forecast_network_demand({week: 60 for week in range(-20, 0)}, 2) == [
        60.0,
        60.0,
    ]
    assert forecast_network_demand({}, 2) == [0.0, 0.0]


def test_segments_are_compact_and_assign_most_patients_to_nearest_centroid(
    spark, sample
):
    result = to_pandas(models.patient_segments(spark, sample))
    query = """
        SELECT patient_id, count(*) FILTER (status = 'Atendido'),
               count(*) FILTER (upper(status) = 'AUSENTE'), count(*) FILTER (status = 'Cancelado'),
               count(DISTINCT prescription_id)
        FROM appointment WHERE patient_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    assert sorted(map(tuple, result.to_numpy()[:, :5])) == to_tuples(
        run_sql(sample, query)
    )
    points = np.log1p(result.to_numpy(float)[:, 1:5])
    assert set(result.segment) == set(range(6))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() > 0.98
    assert assigned_distances.sum() < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_handle_fewer_distinct_points_than_clusters(spark, warehouse):
    result = to_pandas(models.patient_segments(spark, warehouse(**GOLDEN)))
    assert len(result) == result.segment.nunique() == 3


def test_unusual_prescribers_flags_outliers_and_adjusts_for_case_mix(spark, warehouse):
    """Doctor 0 charges triple, 1 overprescribes one medication, 2 only sees elderly patients."""
    rng = random.Random(5)
    appointments, items = [], []
    for row_id in range(3000):
        doctor = row_id % 30
        is_elderly = doctor == 2 or rng.random() < 0.3
        appointments.append((row_id, int(is_elderly), doctor, *[None] * 5, row_id))
        medication = (
            7
            if doctor == 1 and rng.random() < 0.6
            else rng.randrange(10) + 10 * is_elderly
        )
        price = (
            rng.randint(80, 120) * (4 if is_elderly else 1) * (3 if doctor == 0 else 1)
        )
        items.append((row_id, row_id, medication, price))
    source = warehouse(
        calendar=[(0, 1, 1, 1995), (1, 1, 1, 1940), (2, 1, 1, 2024)],
        patient=[(n, None, None, None, n, True) for n in (0, 1)],
        doctor_specialty=[(doctor, doctor, 1) for doctor in range(30)],
        prescription=[(row_id, 2) for row_id in range(3000)],
        appointment=appointments,
        prescription_item=items,
    )
    result = to_pandas(models.unusual_prescribers(spark, source)).set_index("doctor_id")
    assert set(result.index[result.audit]) == {0, 1}
    assert result.cost_ratio[0] == pytest.approx(3, rel=0.1)
    assert result.top_medication_id[1] == 7


def test_prescriber_without_case_mix_peers_falls_back_to_specialty_baseline(
    spark, warehouse
):
    """Only doctor 0 sees elderly patients, each of whom gets an expensive extra pharmacy item."""
    row_ids = range(200)
    source = warehouse(
        calendar=[(0, 1, 1, 1995), (1, 1, 1, 1940), (2, 1, 1, 2024)],
        patient=[(n, None, None, None, n, True) for n in (0, 1)],
        doctor_specialty=[(doctor, doctor, 1 + (doctor == 9)) for doctor in range(10)],
        prescription=[(n, 2) for n in row_ids],
        appointment=[(n, int(n % 10 == 0), n % 10, *[None] * 5, n) for n in row_ids],
        prescription_item=[(n, n, n % 3, 100) for n in row_ids],
        pharmacy_item=[(n, n, 7, 300) for n in row_ids[::10]],
    )
    scores_df = models.unusual_prescribers(spark, source, pharmacy_lines=True)
    result = to_pandas(scores_df).set_index("doctor_id")
    assert set(result.index[result.audit]) == {0}
    assert (result.cost_ratio[0], result.top_medication_id[0]) == (pytest.approx(4), 7)
    assert result.compared.sort_index().tolist() == [20] * 9 + [0]


@pytest.mark.parametrize(
    "model, column",
    [
        (models.demand_forecast, "forecast"),
        (models.overbooking_plan, "extra_bookings"),
        (models.patient_segments, "segment"),
        (models.payment_delay_prediction, "predicted_days"),
        (models.unusual_prescribers, "score"),
    ],
)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward, empty, model, column
):
    predictions = to_pandas(model(spark, awkward))[column]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    assert model(spark, empty).collect() == []
