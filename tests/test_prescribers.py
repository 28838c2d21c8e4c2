"""Test prescriber peer comparison when doctors see patients from many strata."""

from collections.abc import Iterator
from itertools import product

import pytest

from clinilake import models
from tests.support.faults import NO_BROADCAST_SETTINGS, settings


def iter_join_output_row_counts(plan) -> Iterator[int]:
    """Yield the output row count of each join in an executed plan."""
    if "Join" in plan.nodeName():
        yield plan.metrics().apply("numOutputRows").value()
    for child_index in range(plan.children().size()):
        yield from iter_join_output_row_counts(plan.children().apply(child_index))


def test_joins_do_not_fan_out_medications_across_patient_strata(spark, warehouse):
    """Three doctors each have three visits in each of fifteen patient strata.

    Doctor 0 prescribes medication 0 on two of the three visits, and the other doctors on one.
    Every other medication is prescribed only once.
    """
    strata = list(product([1, 2, 3, 4, None], [True, False, None]))
    visits = list(enumerate(product(range(3), range(len(strata)), range(3)), start=1))
    source = warehouse(
        calendar=[
            (n, 1, 1, year) for n, year in enumerate([2024, 2020, 2000, 1970, 1940])
        ],
        patient=[(n, None, None, None, *stratum) for n, stratum in enumerate(strata)],
        doctor_specialty=[(doctor_id, doctor_id, 1) for doctor_id in range(3)],
        prescription=[(n, 0) for n, _ in visits],
        appointment=[
            (n, patient_id, doctor_id, *[None] * 5, n)
            for n, (doctor_id, patient_id, _) in visits
        ],
        prescription_item=[
            (n, n, 0 if visit_index <= (doctor_id == 0) else n, 100)
            for n, (doctor_id, _, visit_index) in visits
        ],
    )
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        scores_df = models.unusual_prescribers(spark, source)
        first_row = min(scores_df.collect())
    assert (
        0
        < max(
            iter_join_output_row_counts(scores_df._jdf.queryExecution().executedPlan())
        )
        <= len(visits)
    )
    assert (
        first_row.doctor_id,
        first_row.top_medication_id,
        first_row.top_observed,
    ) == (0, 0, 30)
    assert first_row.top_expected == pytest.approx(15.5)
