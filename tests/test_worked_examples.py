"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from macrofolio.jobs import JOBS
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_rows_equal,
    make_project,
    make_observation,
    make_series,
)

LATER = datetime(2025, 12, 1)


@pytest.fixture
def run(spark, source_of):
    return lambda job, **tables: JOBS[job](spark, source_of(**tables))


def test_risk_ranking_gives_ties_equal_rank_with_gaps(run):
    rates = {"XAA": [5, 20], "XBB": [10, 10], "OTHER": [15, 20], "NEW": [None, 5]}
    ranking_df = run(
        "risk_ranking",
        raw_cpi=[row for code in rates for row in make_series(code, 2018, [100] * 3)],
        raw_unemployment=[
            row for code in rates for row in make_series(code, 2019, rates[code])
        ],
    )
    assert_rows_equal(
        ranking_df,
        [
            ("OTHER", 2019, 6.0, 1, None, 3, None),
            ("XBB", 2019, 4.0, 2, 1, 3, None),
            ("XAA", 2019, 2.0, 3, 2, 3, None),
            ("OTHER", 2020, 8.0, 1, None, 4, 0),
            ("XAA", 2020, 8.0, 1, 1, 4, 2),
            ("XBB", 2020, 4.0, 3, 2, 4, -1),
            ("NEW", 2020, 2.0, 4, None, 4, None),
        ],
    )


def test_seasonal_adjustment_removes_december_price_spike(run):
    months = [(year, month) for year in (2020, 2021) for month in range(1, 13)]
    cpi_by_month = dict.fromkeys(range(1, 12), 99.0) | {12: 111.0}
    rows = [
        make_observation("XAA", f"{year}-{month:02d}", cpi_by_month[month])
        for year, month in months
    ]
    # Every 12-month window averages 100. The first and last six months lack a full 13-month centered window.
    trends = [None] * 6 + [100.0] * 12 + [None] * 6
    expected = [
        (
            "XAA",
            year,
            month,
            cpi_by_month[month],
            trend,
            cpi_by_month[month] / 100,
            100.0,
        )
        for (year, month), trend in zip(months, trends)
    ]
    adjusted_df = run(
        "seasonally_adjust_cpi", raw_cpi=[*rows, make_observation("XBB", "2020-01", 50)]
    )
    assert_rows_equal(
        adjusted_df, [*expected, ("XBB", 2020, 1, 50.0, None, None, None)]
    )


def test_regression_recovers_known_coefficients(run):
    log_investments = [1, 3, 2, 5, 4, 1]
    rates = [10.0]
    for log_investment in log_investments:
        rates.append(8 + 0.5 * rates[-1] - log_investment)
    projects = [
        make_project(
            f"P{year}",
            apprvl_dt=f"{year}-01-01",
            totl_cost_orig=repr(math.exp(log_investment)),
        )
        for year, log_investment in enumerate(log_investments, 2000)
    ]
    tables = {
        "raw_projects": projects,
        "raw_unemployment": make_series("XAA", 2000, rates),
    }
    (fit,) = run("unemployment_investment_regression", **tables).collect()
    assert tuple(fit) == pytest.approx(("XAA", 6, 8, 0.5, -1, 0), abs=1e-6)


def test_reconciliation_counts_each_project_row_once(run):
    projects = [
        make_project(totl_cost_orig="valor", cntry_cd=None),
        make_project(totl_cost_orig="1", cntry_cd="NA"),
        make_project(totl_cost_orig="2", apprvl_dt="pronto"),
        make_project(totl_cost_orig="4", cntry_cd="ZZ"),
        make_project(totl_cost_orig="8", cntry_cd="BB"),
        *[make_project(totl_cost_orig="16")] * 2,
    ]
    cpi_rows = make_series("XAA", 2020, [100]) * 3
    assert_rows_equal(
        run("investment_reconciliation", raw_projects=projects, raw_cpi=cpi_rows),
        [
            ("bad_cost", 1, None, None),
            ("bad_code", 1, 1.0, None),
            ("bad_year", 1, 2.0, None),
            ("unmapped_country", 1, 4.0, None),
            ("no_indicators", 1, 8.0, None),
            ("reported", 2, 32.0, 96.0),
        ],
    )


def test_new_release_restates_adds_and_removes_inflation_rates(run):
    released_cpi = {2011: 125, 2012: 200, 2014: 0, 2016: 100, 2017: 150}
    lines = [
        (year, "cpi", f"L,XAA,{year},,{value}", LATER)
        for year, value in released_cpi.items()
    ]
    stale_line = (1, "cpi", "L,XAA,2013,,999", DEFAULT_LOADED_AT)
    cpi_rows = make_series("XAA", 2010, [100, 160, 200, 220, 440])
    assert_rows_equal(
        run(
            "inflation_restatements",
            raw_cpi=cpi_rows,
            indicator_lines=[*lines, stale_line],
        ),
        [
            ("XAA", 2011, 60.0, 25.0, "restated"),
            ("XAA", 2012, 25.0, 60.0, "restated"),
            ("XAA", 2014, 100.0, None, "removed"),
            ("XAA", 2017, None, 50.0, "added"),
        ],
    )


def test_signature_delay_interpolates_percentiles_and_counts_negative_delays_separately(
    run,
):
    sign_dates = [
        "2020-06-15",
        "2020-06-25",
        "2020-07-05",
        "2020-08-04",
        "2020-06-14",
        None,
    ]
    projects = [
        make_project(str(day), apprvl_dt="2020-06-15 23:00:00", sign_dt=day)
        for day in sign_dates
    ]
    null_type_project = make_project("untyped", opertyp_nm=None, sign_dt="2019-01-01")
    assert_rows_equal(
        run("signature_delay", raw_projects=[*projects, null_type_project]),
        [
            ("XAA", "Préstamo", 4, 1, 20.0, 15.0, 41.0),
            ("XAA", None, 0, 1, None, None, None),
        ],
    )


def test_cube_distinguishes_null_sector_from_subtotal(run):
    closed_project = make_project(
        "P2", sector_nm=None, publc_sts_nm="Cerrado", totl_cost_orig="50"
    )
    expected = []
    groupings = [(0, "XAA", 2020), (1, "XAA", None), (4, None, 2020), (5, None, None)]
    for grouping_id, country, year in groupings:
        expected += [
            (grouping_id, country, "Agua", year, 1, 1, 100.0, 100.0),
            (grouping_id, country, None, year, 1, 0, 50.0, 50.0),
            (grouping_id + 2, country, None, year, 2, 1, 150.0, 75.0),
        ]
    assert_rows_equal(
        run(
            "investment_cube",
            raw_projects=[make_project(), make_project(), closed_project],
        ),
        expected,
    )


def test_rejected_row_reports_first_failed_validation(run):
    rejects_df = run(
        "staging_rejects",
        raw_projects=[
            make_project(),
            make_project(cntry_cd=" na ", totl_cost_orig="x"),
        ],
        raw_cpi=[
            make_observation("XAA", 2020, "x", name="valor"),
            *[make_observation("XAA", "2020-01", 1)] * 2,
        ],
        raw_unemployment=[
            make_observation("NA", "2020-01", 1),
            make_observation("XAA", "never", "5 %"),
        ],
    )
    assert_rows_equal(
        rejects_df,
        [
            (
                "raw_projects",
                "code",
                " na ",
                "Alfónia",
                "2020-06-15",
                "x",
                DEFAULT_LOADED_AT,
            ),
            ("raw_cpi", "name", "XAA", "valor", "2020", "x", DEFAULT_LOADED_AT),
            *[("raw_cpi", "year", "XAA", "Lugar", "2020-01", "1", DEFAULT_LOADED_AT)]
            * 2,
            (
                "raw_unemployment",
                "value",
                "XAA",
                "Lugar",
                "never",
                "5 %",
                DEFAULT_LOADED_AT,
            ),
        ],
    )


def test_duplicate_audit_distinguishes_duplicates_from_versions_and_matches_ids_exactly(
    run,
):
    projects = [
        make_project(),
        make_project(loaded=LATER),
        make_project(sector_nm=None),
        make_project("p1"),
    ]
    projects += [make_project(""), make_project(None)] * 2
    assert_rows_equal(
        run("audit_duplicate_ids", raw_projects=projects), [("P1", 3, 2), ("", 2, 1)]
    )


def test_null_audit_reports_row_once_per_null_column(run):
    null_rows_df = run(
        "audit_null_rows",
        raw_projects=[
            make_project(None, cntry_cd=None),
            make_project("", cntry_cd="NULL"),
        ],
        raw_cpi=[
            make_observation(None, 2020, 1),
            make_observation("XAA", 2020, 1, name=None),
        ],
    )
    project_values = (None, None, "Alfónia", "2020-06-15", "100", DEFAULT_LOADED_AT)
    assert_rows_equal(
        null_rows_df,
        [
            ("raw_projects", "oper_num", *project_values),
            ("raw_projects", "cntry_cd", *project_values),
            (
                "raw_cpi",
                "country_name",
                None,
                "XAA",
                None,
                "2020",
                "1",
                DEFAULT_LOADED_AT,
            ),
        ],
    )
