"""Tests for the state multi-step jobs leave after reruns, failures and interruptions."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from macrofolio.jobs import JOBS
from macrofolio.models.marts import (
    INDICATOR_FACTS,
    INFLATION_MART,
    MARTS,
    RISK_MART,
    mart_country_financial_risk,
)
from macrofolio.models.staging import UnreadableDate
from macrofolio.plans import build, gates, landing, merges, publishing, refresh, runs
from macrofolio.quality.audit import AuditFailedError
from macrofolio.sources.readers import MissingColumnError, MissingTableError
from macrofolio.sources.schemas import RAW_TABLES
from macrofolio.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_LOADED_AT,
    make_arrow_table,
    assert_matches_spec,
    assert_rows_equal,
    failing_writes,
    make_project,
    make_observation,
    collect_sorted_rows,
    make_series,
)

LATER = datetime(2025, 12, 1)


def make_document(
    record_id: int, oper_num: str, emitted_at: datetime = DEFAULT_LOADED_AT
) -> tuple:
    fields = {"cntry_cd": "AA", "apprvl_dt": "2020-01-01", "totl_cost_orig": "7"}
    return (record_id, json.dumps({"oper_num": oper_num, **fields}), emitted_at)


# Synthetic feeds, each with a duplicate record and a truncated record.
FEEDS = {
    "project_documents": [
        make_document(1, "P1"),
        make_document(1, "P1"),
        (2, '{"oper', DEFAULT_LOADED_AT),
    ],
    "indicator_lines": [
        *[(1, "cpi", "Lugar,XAA,2020,,200", DEFAULT_LOADED_AT)] * 2,
        (2, "unemployment", "Lugar,AA,2020,,10", DEFAULT_LOADED_AT),
        (3, "cpi", "Lugar,XAA", DEFAULT_LOADED_AT),
    ],
}
FEED_MART = [("Alfónia", "XAA", "2020", 10.0, 200.0, 1, 7.0, 7.0, 0, 5.2)]
RAW = {
    "raw_projects": [make_project()],
    "raw_cpi": make_series("XAA", 2019, [100, 110]),
}


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


def get_step_statuses(source: str, warehouse: Warehouse) -> list[tuple]:
    return [
        (step.status, step.attempt)
        for step in runs.PipelineRun(source, warehouse).report().collect()
    ]


def test_ingestion_retries_without_creating_duplicates(
    spark, source_of, output, warehouse
):
    source = source_of(**FEEDS)
    with failing_writes("raw_projects", times=3):
        assert landing.land_projects(spark, source, output, retry_delay=0).count() == 1
    with failing_writes("raw_cpi", times=1):
        assert (
            landing.land_indicators(spark, source, output, retry_delay=0).count() == 2
        )
    assert_rows_equal(
        warehouse.read(landing.DOCUMENT_QUARANTINE), FEEDS["project_documents"][-1:]
    )
    assert_rows_equal(
        warehouse.read(landing.LINE_QUARANTINE), FEEDS["indicator_lines"][-1:]
    )


def test_ingestion_fails_after_three_retries(spark, source_of, output, warehouse):
    with failing_writes("raw_projects", times=4), pytest.raises(OSError):
        landing.land_projects(spark, source_of(**FEEDS), output, retry_delay=0)
    assert not warehouse.exists("raw_projects")


def test_flat_export_ingestion_adds_missing_load_timestamp(
    spark, source_of, tmp_path, output, warehouse
):
    cpi_csv = 'value,iso,note,country_name,period,date\n"1,50",XAA,x,Lugar,2020,\n'
    Path(tmp_path, "raw_cpi.csv").write_text(cpi_csv)
    landing.land_flat_exports(
        spark, [str(tmp_path), source_of(**RAW)], output, LATER.isoformat()
    )
    assert_rows_equal(
        warehouse.read("raw_cpi"), [make_observation("XAA", 2020, "1,50", loaded=LATER)]
    )
    assert_rows_equal(warehouse.read("raw_projects"), RAW["raw_projects"])


def test_end_to_end_run_is_idempotent(spark, source_of, output, warehouse):
    source = source_of(**FEEDS)
    table_names = [*MARTS, *(table.name for table in RAW_TABLES)]
    assert_rows_equal(runs.run_end_to_end(spark, source, output), FEED_MART)
    snapshot = {
        name: collect_sorted_rows(warehouse.read(name))
        for name in [*table_names, publishing.MART_CATALOG]
    }

    runs.run_end_to_end(spark, source, output, database="dashboards", resume=True)
    assert warehouse.version_number("raw_projects") == 2
    assert {
        name: collect_sorted_rows(warehouse.read(name)) for name in snapshot
    } == snapshot
    assert_rows_equal(spark.table(RISK_MART), FEED_MART)
    assert_rows_equal(spark.newSession().table(f"dashboards.{RISK_MART}"), FEED_MART)


def test_failed_audit_stops_run_and_records_failure(
    spark, source_of, output, warehouse
):
    source = source_of(
        **FEEDS
        | {"project_documents": [make_document(1, "P1"), make_document(2, "P1")]}
    )
    assert runs.run_end_to_end(spark, source, output).isEmpty()
    assert get_step_statuses(source, warehouse)[2:] == [
        ("failed", None),
        *[("skipped", None)] * 2,
    ]
    assert not any(map(warehouse.exists, ["stg_cpi", *MARTS]))
    with pytest.raises(AuditFailedError, match="unique on raw_projects.oper_num: 1"):
        runs.run_end_to_end(spark, source, output, resume=True, enforce=True)


def test_crashed_run_resumes_and_tolerates_catalog_failure(
    spark, source_of, output, warehouse
):
    source = source_of(**FEEDS)
    with failing_writes("stg_cpi"), pytest.raises(OSError):
        runs.run_end_to_end(spark, source, output)
    with pytest.raises(ValueError, match="for the year 2026"):
        runs.run_end_to_end(spark, source, output, run_year=2030, resume=True)

    with failing_writes(publishing.MART_CATALOG):
        assert_rows_equal(
            runs.run_end_to_end(spark, source, output, resume=True), FEED_MART
        )
    assert get_step_statuses(source, warehouse) == [("done", 1)] * 3 + [("done", 2)] * 2
    assert [warehouse.version_number(table.name) for table in RAW_TABLES] == [1, 1, 1]

    assert not warehouse.exists(publishing.MART_CATALOG)
    catalog = collect_sorted_rows(publishing.refresh_mart_catalog(spark, output))
    assert (INFLATION_MART, "cpi_anterior", "double", 1, 1) in catalog


def test_failed_model_blocks_only_downstream_models(
    spark, source_of, output, warehouse
):
    with failing_writes(INDICATOR_FACTS), pytest.raises(OSError):
        build.build_all_models(spark, source_of(**RAW), output)
    assert [name for name in MARTS if not warehouse.exists(name)] == [
        INDICATOR_FACTS,
        RISK_MART,
    ]


def test_strict_build_fails_before_writing_models(spark, source_of, output, warehouse):
    source = source_of(
        **RAW, raw_unemployment=[make_observation("XAA", 2020, 5, "12/31/2020")]
    )
    with pytest.raises(UnreadableDate):
        build.build_all_models(spark, source, output, strict=True)
    assert not any(map(warehouse.exists, ["stg_cpi", *MARTS]))


def test_quarantine_stores_full_rows_with_failed_check(
    spark, source_of, output, warehouse
):
    latest = make_project(loaded=LATER, totl_cost_orig="5")
    older = make_project()
    missing_code = make_project(loaded=LATER, cntry_cd=None)
    missing_name = make_observation("XAA", 2020, 1, name=None)
    source = source_of(
        raw_projects=[latest, latest, older, missing_code],
        raw_cpi=[missing_name, make_observation("XAA", 2020, 2)],
    )
    mart_df = gates.quarantine_and_build(spark, source, output)
    assert_rows_equal(mart_df.select("cpi_value", "total_investment_bid"), [(2.0, 5.0)])
    assert_rows_equal(
        warehouse.read("quarantine_raw_projects"),
        [(*row, "unique", "oper_num") for row in (latest, older)]
        + [(*missing_code, "not_null", "cntry_cd")],
    )
    assert_rows_equal(
        warehouse.read("quarantine_raw_cpi"),
        [(*missing_name, "not_null", "country_name")],
    )


def test_rebuild_blocked_by_quality_gate_writes_no_models(
    spark, source_of, output, warehouse
):
    source = source_of(
        **RAW | {"raw_projects": [make_project(), make_project(), make_project(None)]}
    )
    assert_rows_equal(
        gates.gated_rebuild(spark, source, output),
        [(1, "published", 0, 0, 2, 1), (2, "stopped", 2, 2, 2, 1)],
    )
    assert {warehouse.version_number(name) for name in ["stg_cpi", *MARTS]} == {1}


def test_project_upsert_is_atomic_and_idempotent(spark, source_of, output, warehouse):
    existing_projects = [
        make_project("old"),
        make_project("newer"),
        make_project("stale"),
    ]
    merges.upsert_projects(spark, source_of(raw_projects=existing_projects), output)
    incoming_documents = [
        make_document(1, "newer", LATER),
        make_document(2, "stale"),
        make_document(3, "new"),
    ]
    source = source_of(project_documents=incoming_documents)
    with failing_writes(merges.PROJECT_REGISTER), pytest.raises(OSError):
        merges.upsert_projects(spark, source, output)
    assert_rows_equal(
        warehouse.read(merges.PROJECT_REGISTER).drop("action"), existing_projects
    )

    merged_df = merges.upsert_projects(spark, source, output)
    expected_actions = {
        "old": "untouched",
        "newer": "updated",
        "stale": "stale",
        "new": "inserted",
    }
    assert_rows_equal(merged_df.select("oper_num", "action"), expected_actions.items())
    assert_rows_equal(
        merges.upsert_projects(spark, source, output).drop("action"),
        merged_df.drop("action"),
    )


def test_indicator_upsert_compares_each_release_with_previous_state(
    spark, source_of, output
):
    def upsert_release(year: int, value: int) -> list[tuple]:
        lines = [(1, "cpi", f"Lugar,XAA,{year},,{value}", LATER)]
        merged_df = merges.upsert_indicators(
            spark, source_of(**RAW, indicator_lines=lines), output
        )
        return collect_sorted_rows(
            merged_df, "year", "previous_value", "value", "action"
        )

    assert upsert_release(2019, 99) == [
        (2019, 100.0, 99.0, "revised"),
        (2020, 110.0, 110.0, "untouched"),
    ]
    assert upsert_release(2020, 110) == [
        (2019, 99.0, 99.0, "untouched"),
        (2020, 110, 110, "confirmed"),
    ]


def test_refresh_recomputes_only_affected_years(spark, source_of, output, warehouse):
    source = source_of(
        **RAW, raw_unemployment=[make_observation("XAA", 2020, 5, loaded=LATER)]
    )
    for stored_name in ("Alfónia", "as stored"):
        mart_df = refresh.refresh_risk_mart(spark, source, output)
        assert_rows_equal(
            mart_df.select(
                "country_name", "unemployment_rate", "total_projects_bid", "refreshed"
            ),
            [(stored_name, None, None, False), ("Alfónia", 5.0, 1, True)],
        )
        assert_rows_equal(
            spark.read.parquet(*warehouse.folders(RISK_MART)), mart_df.drop("refreshed")
        )
        warehouse.write(
            RISK_MART, mart_df.drop("refreshed").replace("Alfónia", "as stored")
        )


def test_refresh_includes_late_arriving_rows_and_rewrites_only_their_partition(
    spark, source_of, output, warehouse
):
    existing_projects = [make_project(), make_project("P2", LATER, totl_cost_orig="10")]
    refresh.refresh_risk_mart(
        spark, source_of(**RAW | {"raw_projects": existing_projects}), output
    )
    folders_before = warehouse.folders(refresh.DAILY_PROJECT_SUMS_TABLE)

    late_project = make_project("P3", datetime(2025, 6, 1), totl_cost_orig="1000")
    source = source_of(**RAW | {"raw_projects": [*existing_projects, late_project]})
    mart_df = refresh.refresh_risk_mart(spark, source, output)
    assert collect_sorted_rows(
        mart_df.filter("year = '2020'"), "total_investment_bid"
    ) == [(1110.0,)]
    assert_rows_equal(
        mart_df.drop("refreshed"), mart_country_financial_risk(spark, source)
    )
    assert warehouse.folders(refresh.DAILY_PROJECT_SUMS_TABLE)[:-1] == folders_before

    tables = [
        RISK_MART,
        refresh.DAILY_PROJECT_SUMS_TABLE,
        refresh.DAILY_OBSERVATIONS_TABLE,
    ]
    versions = list(map(warehouse.version_number, tables))
    assert_rows_equal(refresh.refresh_risk_mart(spark, source, output), mart_df)
    assert list(map(warehouse.version_number, tables)) == versions


@pytest.mark.parametrize("job", ["build_all_models", "refresh_risk_mart", RISK_MART])
def test_published_table_reflects_latest_rebuild(spark, source_of, output, job):
    JOBS[job](spark, source_of(**RAW), output, database=f"of_{job}")
    JOBS[job](
        spark, source_of(raw_cpi=make_series("XAA", 2018, [90, 100, 110])), output
    )
    assert spark.newSession().table(f"of_{job}.{RISK_MART}").count() == 3


def test_build_writes_no_models_when_audit_fails(spark, source_of, output, warehouse):
    with pytest.raises(AuditFailedError):
        build.build_all_models(
            spark, source_of(raw_projects=[make_project()] * 2), output, audit=True
        )
    assert not any(map(warehouse.exists, ["stg_cpi", *MARTS]))


def test_renamed_source_column_fails_every_build(spark, source_of, output, warehouse):
    source = source_of(**RAW)
    rows_before = collect_sorted_rows(
        mart_country_financial_risk(spark, source, output)
    )
    renamed_table = make_arrow_table("raw_cpi", RAW["raw_cpi"]).rename_columns(
        {"value": "valor"}
    )
    pq.write_table(renamed_table, Path(source, "raw_cpi.parquet"))
    for job in (
        "build_all_models",
        "gated_rebuild",
        "refresh_risk_mart",
        "stream_fact_indicators",
    ):
        with pytest.raises(MissingColumnError, match="raw_cpi has no column value"):
            JOBS[job](spark, source, output)
    assert_rows_equal(warehouse.read(RISK_MART), rows_before)


def test_missing_column_in_one_sync_leaves_marts_unchanged(
    spark, source_of, tmp_path, output, warehouse
):
    source = source_of(**RAW)
    table_dir = tmp_path / "raw_cpi.parquet"
    build.build_all_models(spark, source, output)
    snapshot = {name: collect_sorted_rows(warehouse.read(name)) for name in MARTS}
    cpi_table = make_arrow_table("raw_cpi", RAW["raw_cpi"])
    table_dir.mkdir()
    for i, sync_table in enumerate(
        [cpi_table, cpi_table.rename_columns({"value": "valor"}), cpi_table]
    ):
        pq.write_table(sync_table, table_dir / f"part-{i}.parquet")
    (outcome,) = gates.attempt_build(spark, [str(tmp_path), source], output).collect()
    assert (outcome.status, outcome.missing_column) == ("bad_schema", "raw_cpi.value")
    for name, rows in snapshot.items():
        assert_rows_equal(warehouse.read(name), rows)


def test_flat_export_ingestion_allows_missing_fields_and_quarantines_malformed_lines(
    spark, source_of, tmp_path, output, warehouse
):
    # Synthetic malformed input: a CSV trailer line and a truncated JSON record.
    cpi_csv = "country_name,iso,period,date,value\nLugar,XAA,2020,,1\nTotal: 1 row\n"
    unemployment_json = '{"country": "Lugar", "isoalpha3": "XAA", "period": 2020, "value": "5"}\n{"coun\n'
    Path(tmp_path, "raw_cpi.csv").write_text(cpi_csv)
    Path(tmp_path, "raw_unemployment.json").write_text(unemployment_json)
    landing.land_flat_exports(
        spark, [str(tmp_path), source_of()], output, DEFAULT_LOADED_AT.isoformat()
    )
    assert_rows_equal(warehouse.read("raw_cpi"), [make_observation("XAA", 2020, 1)])
    assert_rows_equal(
        warehouse.read("raw_unemployment"), [make_observation("XAA", 2020, 5)]
    )
    assert_rows_equal(warehouse.read("quarantine_export_raw_cpi"), [("Total: 1 row",)])
    assert_rows_equal(
        warehouse.read("quarantine_export_raw_unemployment"), [('{"coun',)]
    )


def test_missing_feed_fails_without_retry(spark, tmp_path):
    with mock.patch("macrofolio.steps.time") as mock_time, pytest.raises(
        MissingTableError
    ):
        landing.land_projects(spark, str(tmp_path))
    assert not mock_time.sleep.called


@pytest.fixture(scope="module")
def prepared(spark, messy_source, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    build.prepare_analysis_tables(spark, messy_source, output_dir)
    return f"prepared:{output_dir}"


@pytest.mark.parametrize(
    "job",
    [
        "country_year_panel",
        "high_inflation_episodes",
        "series_gaps",
        "current_country_risk",
    ],
)
def test_analyses_run_on_prepared_tables_without_raw_tables(
    spark, messy_source, prepared, job
):
    assert_matches_spec(JOBS[job](spark, prepared), messy_source, job)
