"""Tests for the CLI, run in-process with the shared Spark session."""

from __future__ import annotations

from datetime import date

import pytest

from macrofolio.cli import build_parser, main
from macrofolio.jobs import JOBS
from macrofolio.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, make_project, make_observation, make_series

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_and_has_help(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name in JOBS:
        assert name in help_text
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_run_year_defaults_to_current_year():
    options = build_parser().parse_args(
        ["build_all_models", "--source", "a", "--output", "b"]
    )
    assert options.run_year == date.today().year


def test_report_is_printed_or_written_to_warehouse(spark, source_of, output, capsys):
    command = [
        "rebase_cpi",
        "--source",
        source_of(raw_cpi=make_series("XAA", 2000, [50, 200])),
    ]
    assert main(command) == 0
    assert "XAA" in capsys.readouterr().out
    assert main([*command, "--base-year", "2000", "--output", output]) == 0
    report_df = Warehouse(spark, output).read("rebase_cpi")
    assert_rows_equal(report_df.select("rebased_cpi"), [(100.0,), (400.0,)])


def test_stream_processes_available_data_and_terminates(spark, source_of, output):
    path_args = [
        "--source",
        source_of(raw_projects=[make_project()]),
        "--output",
        output,
    ]
    assert main(["stream_project_totals", *path_args, "--files-per-batch", "1"]) == 0
    assert Warehouse(spark, output).read("project_totals").count() == 1


def test_validation_failures_set_nonzero_exit_code(spark, source_of, output):
    clean_source = source_of(raw_projects=[make_project()])
    dirty_source = source_of(
        raw_projects=[make_project(None)],
        raw_cpi=[make_observation("XAA", 2020, 1, "ayer")],
    )
    assert main(["audit_sources", "--source", clean_source]) == 0
    assert main(["audit_sources", "--source", output]) == 1
    assert (
        main(["stg_cpi", "--source", dirty_source, "--output", output, "--strict"]) == 1
    )
    assert main(["audit_sources", "--source", dirty_source, "--output", output]) == 1
    report_df = Warehouse(spark, output).read("audit_sources")
    assert_rows_equal(report_df.groupBy("passed").count(), [(True, 4), (False, 1)])
