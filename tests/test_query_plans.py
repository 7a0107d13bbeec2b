"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from macrofolio.jobs import JOBS
from macrofolio.models import history, marts
from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import CPI, INDICATORS
from macrofolio.models.staging import (
    read_indicators,
    load_staged_indicator,
    load_staged_projects,
)
from macrofolio.sources.schemas import COUNTRY_MAPPING
from tests.support import MEMBERS, plan_of

EXPECTED_SHUFFLES = {
    "project_totals": 1,
    "current_projects": 1,
    "latest_indicators": 1,
    "country_year_panel": 2,
    "rolling_volatility": 2,
    "high_inflation_episodes": 2,
    "splice_cpi_base_changes": 2,
    "seasonally_adjust_cpi": 2,
    "project_status_history": 2,
    "risk_ranking": 2,
    "investment_cube": 3,
    "recover_project_dates": 0,
    "audit_null_rows": 0,
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_staging_broadcasts_country_lookup_without_shuffle(spark, small_source):
    indicator_dfs = [
        load_staged_indicator(spark, small_source, rules) for rules in INDICATORS
    ]
    for plan in map(
        plan_of, [load_staged_projects(spark, small_source), *indicator_dfs]
    ):
        assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
        assert count_shuffles(plan) == 0


def test_large_mapping_is_not_broadcast(spark, small_source, crowded):
    assert "Broadcast" not in plan_of(load_staged_projects(spark, small_source))


def test_small_mapping_without_statistics_is_broadcast(spark, small_source):
    spark.createDataFrame(MEMBERS, COUNTRY_MAPPING.schema).createOrReplaceTempView(
        "unsized"
    )
    staged_df = load_staged_projects(
        spark, ["country_mapping=catalog:unsized", small_source]
    )
    assert re.findall(r"\w+Join", plan_of(staged_df)) == ["BroadcastHashJoin"]


def test_non_member_countries_are_filtered_before_value_parsing(spark, small_source):
    raw_indicators = read_indicators(spark, small_source, [CPI])
    plan = plan_of(
        marts.member_readings(raw_indicators, CountryLookup.read(spark, small_source))
    )
    above_parsing, below_parsing = plan.split("Generate ", 1)
    assert "Join" not in above_parsing and re.search(
        "BroadcastHashJoin.*Inner", below_parsing
    )


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_reports_have_expected_shuffle_count_and_no_expensive_operators(
    spark, small_source, job
):
    plan = plan_of(JOBS[job](spark, small_source))
    assert count_shuffles(plan) == EXPECTED_SHUFFLES[job]
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SinglePartition", plan)


def test_project_totals_prunes_unused_columns(spark, small_source):
    plan = plan_of(marts.project_totals(spark, small_source), "formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(oper_num.*)>", plan)
    expected_columns = [
        "oper_num",
        "apprvl_dt",
        "cntry_cd",
        "publc_sts_nm",
        "totl_cost_orig",
    ]
    assert re.findall(r"(\w+):", schema) == expected_columns


@pytest.mark.parametrize("job", ["project_totals", "investment_growth"])
def test_year_filters_do_not_reparse_dates(spark, small_source, job):
    assert plan_of(JOBS[job](spark, small_source)).count("regexp_extract(") == 1


def test_price_analyses_do_not_read_unemployment(spark, small_source):
    assert "isoalpha3" not in plan_of(JOBS["rebase_cpi"](spark, small_source))


def test_recent_year_filter_is_applied_after_window(spark, small_source):
    plan = plan_of(
        marts.annual_inflation(load_staged_indicator(spark, small_source, CPI), 2026)
    )
    above_window, below_window = plan.split("Window ")
    assert ">= 2016" in above_window and ">= 2016" not in below_window


def test_vintages_do_not_sort_or_shuffle_after_exploding_dates(spark, small_source):
    dates = [f"2025-{month:02d}-01" for month in range(1, 13)]
    plan = plan_of(history.indicator_vintages(spark, small_source, dates))
    above_explode, below_explode = plan.split("Generate ", 1)
    assert not re.search("Sort|Exchange", above_explode)
    assert below_explode.count("partial_max(") == 1
    assert re.search("Exchange .*\n.*partial_max", below_explode)


@pytest.mark.parametrize(
    ("job", "reduction"),
    [
        ("current_projects", "partial_max"),
        ("top_projects", "WindowGroupLimit.*Partial"),
    ],
)
def test_map_side_reduction_runs_before_shuffle(spark, small_source, job, reduction):
    assert re.search(
        f"Exchange .*\n.*{reduction}", plan_of(JOBS[job](spark, small_source))
    )
