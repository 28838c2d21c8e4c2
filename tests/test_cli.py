import pytest

from clinilake import Table, Warehouse
from clinilake.cli import JOBS, build_parser, main
from tests.support.comparing import assert_same_rows
from tests.support.golden import GOLDEN


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("clinilake.cli.build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_is_printed_and_written(spark, warehouse, tmp_path, capsys):
    main(
        [
            "attendance_by_facility",
            warehouse(**GOLDEN),
            f"--output={tmp_path}",
            "--format=csv",
        ]
    )
    assert "Central" in capsys.readouterr().out
    output_df = Table(spark, tmp_path / "attendance_by_facility").read()
    assert_same_rows(output_df, [("Central", 3), ("Annex", 1)])


def test_job_parameters_are_exposed_as_cli_options(spark, warehouse, tmp_path):
    date_options = ["--first-day=2024-02-01", "--last-day=2024-02-29"]
    main(["build_calendar", warehouse(), f"--output={tmp_path}", *date_options])
    assert Warehouse(spark, tmp_path)["calendar"].count() == 29


def test_streaming_job_accepts_files_per_batch_option(spark, warehouse, tmp_path):
    options = [f"--output={tmp_path}", "--files-per-batch=1"]
    main(["stream_prescription_balance", warehouse(**GOLDEN), *options])
    assert Table(spark, tmp_path / "balances").read().count() == 4
