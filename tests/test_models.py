"""Tests for staging models and marts on small synthetic inputs with hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest

from macrofolio.models import current, history, marts, panel, staging
from macrofolio.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_rows_equal,
    make_project,
    make_observation,
    make_series,
)

LATER = datetime(2025, 9, 1)


def test_stg_projects_requires_valid_country_code_and_cost(spark, source_of):
    rows = [
        make_project(
            "mapped", cntry_cd="\u00a0aa ", totl_cost_orig="12,5", loc_cntrprt="2,5"
        ),
        make_project(
            "standard code", cntry_cd="xaa", cntry_nm=" as is ", apprvl_dt="01/15/2019"
        ),
        make_project("day as year", apprvl_dt="2019/01/15"),
        *[
            make_project(cntry_cd=code)
            for code in (None, " ", "null", "NA", "cntry_cd")
        ],
        *[make_project(totl_cost_orig=cost) for cost in (None, "valor", "1,234.5")],
    ]
    staging.stg_projects(spark, source_of(raw_projects=rows))
    columns = "country_name, approval_year, approval_date, total_cost_usd, local_counterpart_usd"
    assert_rows_equal(
        spark.sql(f"SELECT project_id, {columns} FROM stg_projects"),
        [
            ("mapped", "Alfónia", "2020", datetime(2020, 6, 15), 12.5, None),
            ("standard code", " as is ", "2019", None, 100.0, 20.0),
            ("day as year", "Alfónia", "15", datetime(2019, 1, 15), 100.0, 20.0),
        ],
    )


def test_cpi_and_unemployment_derive_year_differently(spark, source_of):
    rows = [
        make_observation("AA", "FY2020", 1),
        make_observation("xaa", "2021-01", 2),
        make_observation("XZZ", "2022Q4", 3, "12/31/2022 12:00:00 AM"),
        make_observation("XZZ", None, 4, "12/31/2023"),
        make_observation("NA", 2024, "5, 5"),
    ]
    source = source_of(raw_cpi=rows, raw_unemployment=rows)
    common_rows = [("XAA", "2020", 1.0), ("XZZ", "2023", 4.0)]
    assert_rows_equal(
        staging.stg_cpi(spark, source).select("country_code", "year", "cpi_value"),
        common_rows,
    )
    assert_rows_equal(
        staging.stg_unemployment(spark, source).select(
            "country_code", "year", "unemployment_rate"
        ),
        [*common_rows, ("XAA", "2021", 2.0), ("NA", "2024", 5.5)],
    )


@pytest.mark.parametrize(
    ("job", "text", "stops"),
    [
        (staging.stg_cpi, "ayer", True),
        (staging.stg_cpi, None, False),
        (staging.stg_unemployment, "12/31/2020", True),
        (staging.stg_unemployment, "ayer", False),
    ],
)
def test_strict_staging_validates_dates_before_writing(
    spark, source_of, output, job, text, stops
):
    rows = [
        make_observation("XAA", 2020, 1, text),
        make_observation("XAA", 2020, "dropped anyway", "1/2"),
    ]
    source = source_of(raw_cpi=rows, raw_unemployment=rows)
    if stops:
        with pytest.raises(staging.UnreadableDate, match=text):
            job(spark, source, output, strict=True)
    else:
        assert job(spark, source, output, strict=True).count() == 1
    assert Warehouse(spark, output).exists(job.__name__) is not stops


def test_fact_join_fans_out_duplicates_and_keeps_unmatched_rows(spark, source_of):
    source = source_of(
        raw_cpi=[make_observation("AA", 2020, 100)] * 3
        + [make_observation("XAA", 2021, 110)],
        raw_unemployment=[make_observation("XAA", 2020, 5, loaded=LATER)] * 2
        + [make_observation("XAA", 2019, 6)],
    )
    country = (hashlib.md5(b"XAA").hexdigest(), "XAA")
    assert_rows_equal(
        marts.fact_financial_indicators(spark, source),
        [(*country, "2020", 5.0, 100.0, LATER)] * 6
        + [
            (*country, "2021", None, 110.0, DEFAULT_LOADED_AT),
            (*country, "2019", 6.0, None, DEFAULT_LOADED_AT),
        ],
    )


def test_inflation_mart_computes_lag_before_year_filter_and_is_sorted(spark, source_of):
    rows = make_series("XBB", 2013, [80, 100, None, 125, 0, 7]) + make_series(
        "XAA", 2018, [3]
    )
    mart_df = marts.mart_annual_inflation(spark, source_of(raw_cpi=rows), run_year=2025)
    assert [tuple(row)[1:] for row in mart_df.collect()] == [
        ("XAA", "2018", 3.0, None, None),
        ("XBB", "2018", 7.0, 0.0, None),
        ("XBB", "2017", 0.0, 125.0, -100.0),
        ("XBB", "2016", 125.0, 100.0, 25.0),
    ]


def test_risk_mart_keeps_only_members_and_has_null_totals_without_projects(
    spark, source_of
):
    source = source_of(
        raw_projects=[
            make_project("P1"),
            make_project(None, totl_cost_orig="300", publc_sts_nm="implementación"),
            make_project("no indicators", apprvl_dt="1999-01-01"),
        ],
        raw_cpi=make_series("XAA", 2020, [200, 100]) + make_series("XZZ", 2020, [100]),
        raw_unemployment=make_series("XAA", 2020, [10]),
    )
    assert_rows_equal(
        marts.mart_country_financial_risk(spark, source),
        [
            ("Alfónia", "XAA", "2020", 10.0, 200.0, 1, 400.0, 200.0, 1, 5.2),
            ("Alfónia", "XAA", "2021", None, 100.0, None, None, None, None, 0.6),
        ],
    )


def test_current_projects_ignores_newer_invalid_rows(spark, source_of):
    rows = [
        make_project(oper_nm="a", totl_cost_orig="1"),
        make_project(oper_nm="b", totl_cost_orig="2", loc_cntrprt="inf"),
        make_project(loaded=LATER, totl_cost_orig="NaN"),
        make_project(loaded=LATER, cntry_cd=None),
    ]
    actual_df = current.current_projects(spark, source_of(raw_projects=rows))
    assert_rows_equal(
        actual_df.select("year", "total_cost_usd", "local_counterpart_usd"),
        [(2020, 2.0, None)],
    )


def test_panel_does_not_compute_inflation_across_year_gaps(spark, source_of):
    source = source_of(
        raw_cpi=make_series("XAA", 2018, [100, 110, None, 150]),
        raw_unemployment=make_series("XAA", 2018, [101, 5]),
    )
    assert_rows_equal(
        panel.country_year_panel(spark, source),
        [
            ("XAA", 2018, True, 100.0, None, None, None),
            ("XAA", 2019, True, 110.0, 5.0, 10.0, 8.0),
            ("XAA", 2021, True, 150.0, None, None, None),
        ],
    )


def test_reverting_to_previous_status_creates_new_version(spark, source_of):
    days = [datetime(2025, 3, day) for day in range(1, 5)]
    rows = [
        make_project(loaded=day, publc_sts_nm=status)
        for day, status in zip(days, [None, None, "b", None])
    ]
    source = source_of(raw_projects=rows)
    assert_rows_equal(
        history.project_status_history(spark, source).drop(
            "project_id", "total_cost_usd"
        ),
        [
            (1, None, days[0], days[2]),
            (2, "b", days[2], days[3]),
            (3, None, days[3], None),
        ],
    )
    assert_rows_equal(
        history.status_transitions(spark, source),
        [(None, "b", 1, 0, 0, 0.0), ("b", None, 1, 0, 0, 0.0)],
    )


def test_revision_is_not_visible_before_its_load_time(spark, source_of):
    later_rows = [
        make_observation("XAA", year, 105, loaded=LATER) for year in (2020, 2021)
    ]
    source = source_of(raw_cpi=[make_observation("XAA", 2020, 100), *later_rows])
    assert_rows_equal(
        history.indicator_vintages(spark, source, ["2025-01-01", "2025-09-01"]),
        [(date(2025, 9, 1), "cpi", "XAA", 2020, 100.0, 105.0, 1)],
    )
    assert_rows_equal(
        history.indicator_revisions(spark, source),
        [("cpi", 2020, 1, 1, 0, 184.0), ("cpi", 2021, 1, 0, 0, None)],
    )


def test_vintages_use_latest_observation_loaded_before_as_of_date(spark, source_of):
    rows = [
        make_observation("XAA", 2020, 109, loaded=datetime(2025, 1, 5)),
        make_observation("XAA", 2020, 108, "2020-06-30", loaded=datetime(2025, 1, 20)),
        make_observation("XAA", 2020, 100, "2020-12-31", loaded=datetime(2025, 1, 20)),
        make_observation("XAA", 2020, 101, "2020-12-31", loaded=datetime(2025, 1, 20)),
        make_observation("XAA", 2019, 90, loaded=datetime(2025, 2, 1)),
        make_observation("XAA", 2020, 99, loaded=datetime(2025, 3, 1)),
        make_observation("XAA", 2021, 120, loaded=datetime(2025, 4, 30, 23, 59)),
        make_observation("XAA", 2020, 98, loaded=LATER),
        make_observation("XAA", 2022, 130, loaded=LATER),
    ]
    source = source_of(
        raw_cpi=rows * 2,
        raw_unemployment=[make_observation("XAA", 2020, 5, loaded=LATER)],
    )
    as_of_dates = [f"2025-{month:02d}-01" for month in (5, 2, 4, 1, 3, 2)]
    assert_rows_equal(
        history.indicator_vintages(spark, source, as_of_dates),
        [
            (date(2025, 2, 1), "cpi", "XAA", 2020, 101.0, 98.0, 1),
            (date(2025, 3, 1), "cpi", "XAA", 2020, 101.0, 98.0, 2),
            (date(2025, 4, 1), "cpi", "XAA", 2020, 99.0, 98.0, 2),
            (date(2025, 5, 1), "cpi", "XAA", 2021, 120.0, 120.0, 3),
        ],
    )
