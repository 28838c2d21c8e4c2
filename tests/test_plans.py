"""Test query plan properties that affect performance on large tables."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from clinilake import (
    analytics,
    drilldowns,
    exports,
    loading,
    models,
    quality,
    reports,
    streaming,
)
from clinilake.analytics import demand
from clinilake.cli import JOBS
from clinilake.operators import bloom, similarity
from clinilake.operators.hot_keys import is_hot_key
from clinilake.plans.dimensions import BRIDGE_LIMIT_SETTING
from clinilake.sources import buckets
from clinilake.sources.warehouse import Warehouse
from tests.support.building import make_booking, make_calendar_rows
from tests.support.comparing import assert_matches_sql, to_tuples
from tests.support.faults import NO_BROADCAST_SETTINGS, settings
from tests.support.golden import GOLDEN

STATIC_DIMENSIONS = {
    "calendar",
    "cancellation_reason",
    "facility",
    "medication",
    "specialty",
}
BATCH_JOBS = [
    name for name in JOBS if name not in (*streaming.__all__, "import_csv_folder")
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_job_plans(job, spark, source) -> str:
    """Run a job and return the plans of every DataFrame it stages, writes or returns."""
    plans = []

    def make_spy(write_method):
        def record_plan_and_write(writer, *args, **options):
            plans.append(get_executed_plan(writer._df))
            write_method(writer, *args, **options)

        return record_plan_and_write

    spies = {
        name: make_spy(getattr(DataFrameWriter, name)) for name in ("save", "parquet")
    }
    with mock.patch.multiple(DataFrameWriter, **spies):
        plans.append(get_executed_plan(job(spark, source)))
    return "\n".join(plans)


def get_tables_scanned_under(plan: str, operator: str) -> set[str]:
    """Return the tables scanned in any subtree of the plan rooted at ``operator``."""
    table_names, operator_depth = set(), None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if operator_depth is not None and depth <= operator_depth:
            operator_depth = None
        if operator_depth is not None:
            table_names.update(re.findall(r"(\w+)\.parquet\]", line))
        elif operator in line:
            operator_depth = depth
    return table_names


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_python_udf_cartesian_product_or_unbounded_broadcast(
    spark, warehouse, name
):
    plans = collect_job_plans(JOBS[name], spark, warehouse(**GOLDEN))
    assert not re.search("Python|Pandas|CartesianProduct", plans)
    # Only the job that returns every pair of facilities needs a nested loop join.
    assert ("NestedLoop" in plans) == (name == "approx_facility_overlap")
    # Exempt Bloom filter pages: their size is capped regardless of the source table.
    masked_plans = re.sub(
        r"BroadcastExchange(.*\n.*HashAggregate\(keys=\[_page#)", r"Pages\1", plans
    )
    assert (
        get_tables_scanned_under(masked_plans, "BroadcastExchange") <= STATIC_DIMENSIONS
    )


def test_bloom_filter_drops_uncovered_patients_before_first_shuffle(spark, awkward):
    plan = get_executed_plan(reports.covered_patient_spend(spark, awkward))
    plan_above_scan = plan[: plan.index("appointment.parquet]")]
    assert re.search(
        r"BroadcastHashJoin .*_page#.*LeftSemi",
        plan_above_scan.rpartition("Exchange")[2],
    )


def test_spend_is_exact_despite_bloom_filter_false_positives(spark, sample):
    with settings(spark, {bloom.LIMIT_SETTING: "1280"}):
        result = reports.covered_patient_spend(spark, sample)
        assert "_page#" in get_executed_plan(result)
        assert_matches_sql(result, reports.covered_patient_spend, sample)


@pytest.mark.parametrize(
    "job",
    [
        analytics.care_episodes,
        drilldowns.prescription_payment_dates,
        drilldowns.prescription_payments,
        reports.reimbursement_delay,
    ],
)
def test_non_static_tables_are_scanned_once(spark, awkward, job):
    scan_counts = Counter(
        re.findall(r"(\w+)\.parquet\]", collect_job_plans(job, spark, awkward))
    )
    assert {
        count for table, count in scan_counts.items() if table not in STATIC_DIMENSIONS
    } == {1}


@pytest.mark.parametrize(
    "job, key",
    [
        (exports.export_open_claims, "prescription_id"),
        (models.unusual_prescribers, "patient_id"),
        (quality.merge_duplicate_patients, "patient_id"),
        (quality.price_outliers, "prescription_id"),
    ],
)
def test_skew_prone_join_is_salted(spark, awkward, job, key):
    assert re.search(
        rf"hashpartitioning\({key}#\w+, _salt", collect_job_plans(job, spark, awkward)
    )


def test_join_on_skewed_price_is_salted(spark, warehouse):
    line_items = [(n, 1, 1, 100 if n else 900) for n in range(2000)]
    source = warehouse(**{**GOLDEN, "prescription_item": line_items})
    outliers_df = quality.price_outliers(spark, source)
    assert re.search(
        r"hashpartitioning\(offer#\w+, _salt", get_executed_plan(outliers_df)
    )
    assert to_tuples(outliers_df) == [(0, 1, 2023, 900, 100, "high")]


@pytest.mark.parametrize("waves", [2, 4])
def test_cube_patient_partition_count_scales_with_bookings(spark, warehouse, waves):
    num_tasks = waves * max(spark.sparkContext.defaultParallelism, 8)
    bookings = [
        make_booking(n, n % 11, patient_id=n % 7 * 100 or None, facility_id=n % 4)
        for n in range(10 * num_tasks)
    ]
    source = warehouse(**{**GOLDEN, "appointment": bookings})
    with mock.patch.object(demand, "CUBE_BOOKINGS_PER_TASK", 10, create=True):
        cube_df = analytics.appointment_cube(spark, source)
    assert re.search(
        rf"\(patient_id#\w+, {num_tasks}\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
    assert_matches_sql(cube_df, analytics.appointment_cube, source)


def test_export_diff_does_not_widen_rows_before_shuffle(spark, warehouse):
    plan = get_executed_plan(loading.changes_since_export(spark, warehouse(**GOLDEN)))
    assert "partial_min" not in plan
    assert plan.count("Exchange hashpartitioning(appointment_id") == 1


def test_hot_export_key_is_pre_aggregated_before_shuffle(spark, warehouse):
    # The export is synthetic test data.
    records = ["medication_id,medication_name,current_price", "2,b,1", "3,c,1"]
    records += [f"1,a,{price}" for price in range(5000)]
    source = warehouse(
        export_file=[(1, "medication", "\n".join(records))],
        medication=[(1, "a", 1), (2, "B", 1), (3, "c", 1), (None, "d", 1)],
    )
    changes_df = loading.changes_since_export(spark, source)
    assert "partial_min(current_price" in get_executed_plan(changes_df)
    assert set(to_tuples(changes_df.drop("table_name"))) == {
        (1, "changed", ("current_price",), 5000),
        (2, "changed", ("medication_name",), 1),
        (None, "stored_only", (), 0),
    }


def test_exact_name_matching_shuffles_patients_once(spark, warehouse):
    plans = collect_job_plans(
        quality.duplicate_patient_pairs, spark, warehouse(**GOLDEN)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*full_name#", plans)) == 1


def test_skewed_patient_name_is_pre_aggregated_before_shuffle(spark, warehouse):
    # The patients are synthetic test data.
    patients = [(10 * n, None, "Ana", "Paz", 0) for n in range(5000)]
    patients += [(-10, None, "Anna", "Paz", 0), (-20, None, "Luis", "Sosa", 0)]
    source = warehouse(calendar=make_calendar_rows("2024-01-01", 1), patient=patients)
    plans = collect_job_plans(quality.duplicate_patient_pairs, spark, source)
    assert "partial_min(patient_id" in plans
    clusters_df = quality.patient_identity_clusters(spark, source).select(
        "person_id", "records"
    )
    assert Counter(to_tuples(clusters_df)) == {(-10, 5001): 5001, (-20, 1): 1}


def test_segments_of_large_birth_date_block_are_shuffled_by_bucket_only(
    spark, warehouse
):
    # The patients are synthetic test data.
    patients = [(n, None, "Ana", f"Paz {n}", 0) for n in range(100)]
    source = warehouse(calendar=make_calendar_rows("2024-01-01", 1), patient=patients)
    with mock.patch.object(similarity, "COMPARISONS_PER_ENTRY", 20):
        plans = collect_job_plans(quality.duplicate_patient_pairs, spark, source)
    first_split_plan = next(
        plan for plan in plans.split("AdaptiveSparkPlan") if "segment#" in plan
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^#]*)#", first_split_plan)
    assert shuffle_keys and all(key.endswith("bucket") for key in shuffle_keys)


def test_publish_reports_runs_hot_key_detection_once_per_column(spark, warehouse):
    with mock.patch(
        "clinilake.sources.warehouse.is_hot_key", wraps=is_hot_key
    ) as hot_key_spy:
        reports.publish_reports(spark, warehouse(**GOLDEN))
    call_counts = Counter(
        (df.columns[0], key) for (df, key), _ in hot_key_spy.call_args_list
    )
    assert set(call_counts.values()) == {1}


def test_bridge_table_uses_its_own_broadcast_limit(spark, awkward):
    with settings(spark, {BRIDGE_LIMIT_SETTING: "1000000"}):
        plan = get_executed_plan(reports.specialty_spend_ytd(spark, awkward))
    assert "doctor_specialty" in get_tables_scanned_under(plan, "BroadcastExchange")


def test_filter_and_projection_are_pushed_down_to_scan(spark, awkward):
    plan = get_executed_plan(reports.attendance_by_facility(spark, awkward))
    assert "EqualTo(status,Atendido)" in plan
    assert "ReadSchema: struct<facility_id:bigint,status:string>" in plan
    assert get_tables_scanned_under(plan, "BroadcastExchange") == {"facility"}


def test_top_ten_applies_partial_window_limit_before_shuffle(spark, awkward):
    plan = get_executed_plan(analytics.top_medications_by_specialty(spark, awkward))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture(scope="module")
def bucketed(spark, awkward, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("bucketed") / "the clinic's copy"
    result = loading.write_warehouse(spark, awkward, output_dir, buckets=4)
    assert_matches_sql(result, loading.write_warehouse, awkward)
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        analytics.net_cost_recovery,
        reports.monthly_cost_recovery,
        reports.reimbursement_delay,
    ],
)
def test_bucketed_layout_avoids_shuffle_on_prescription_id(
    spark, awkward, bucketed, job
):
    prescription_shuffle = "Exchange hashpartitioning(prescription_id"
    assert prescription_shuffle in get_executed_plan(job(spark, awkward))
    result = job(spark, bucketed)
    assert prescription_shuffle not in get_executed_plan(result)
    assert_matches_sql(result, job, awkward)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_warehouse_can_be_bucketed(spark, empty, tmp_path):
    loading.write_warehouse(spark, empty, tmp_path, buckets=4)
    assert reports.reimbursement_delay(spark, tmp_path).isEmpty()


def test_table_with_hot_prescription_key_is_not_bucketed(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ALWAYS_FEW_ROWS", 100)
    source = warehouse(**{**GOLDEN, "payment": [(n, 1, 7, 5) for n in range(2000)]})
    loading.write_warehouse(spark, source, tmp_path, buckets=4)
    warehouse_copy = Warehouse(spark, tmp_path)
    bucketed_flags = [
        warehouse_copy.is_bucketed(name, "prescription_id")
        for name in ("prescription", "payment")
    ]
    assert bucketed_flags == [True, False]
    result = reports.reimbursement_delay(spark, warehouse_copy)
    assert "_salt" in get_executed_plan(result)
    assert_matches_sql(result, reports.reimbursement_delay, source)
