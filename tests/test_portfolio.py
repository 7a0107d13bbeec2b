"""Tests for portfolio reports on synthetic projects, including estimates with no SQL spec."""

from __future__ import annotations

import random
from datetime import datetime

from macrofolio.portfolio import duplicates, exposure, investment
from tests.support import assert_quantiles, assert_rows_equal, make_project, make_series


def test_cost_quantiles_are_accurate_for_long_tails_and_small_groups(spark, source_of):
    rng = random.Random(0)
    group_sizes = {"XZA": 60_000, "XZB": 7, "XZC": 1}
    costs = {
        code: [rng.paretovariate(1) for _ in range(size)]
        for code, size in group_sizes.items()
    }
    rows = [
        make_project(cntry_cd=code, totl_cost_orig=str(cost))
        for code, values in costs.items()
        for cost in [*values, "NaN", "inf", "valor"]
    ]
    result_rows = investment.approx_cost_quantiles(
        spark, source_of(raw_projects=rows)
    ).collect()
    assert {row.country_code: row.projects for row in result_rows} == group_sizes
    for row in result_rows:
        estimates = {0.5: row.p50_cost, 0.9: row.p90_cost, 0.99: row.p99_cost}
        assert_quantiles(estimates, costs[row.country_code])


def test_duplicates_are_grouped_transitively_by_name_or_cost(spark, source_of):
    rows = [
        make_project("P3", oper_nm=" puente\tnorte", totl_cost_orig="1"),
        make_project("P2", oper_nm="PUENTE NORTE", totl_cost_orig="2"),
        make_project("P1", oper_nm=None, totl_cost_orig="2"),
        make_project("other year", oper_nm="Puente norte", apprvl_dt="2019-06-15"),
        *[
            make_project(oper_num, oper_nm=" ", totl_cost_orig="0")
            for oper_num in ("blank", "free")
        ],
    ]
    groups_df = duplicates.duplicate_project_groups(spark, source_of(raw_projects=rows))
    assert_rows_equal(
        groups_df, [(oper_num, "XAA", 2020, "P1", 3) for oper_num in ("P1", "P2", "P3")]
    )


def test_skewed_project_name_forms_one_duplicate_group(spark, source_of, crowded):
    rows = [
        make_project(f"P{i:03d}", oper_nm="Obra", totl_cost_orig=str(i))
        for i in range(300)
    ]
    groups_df = duplicates.duplicate_project_groups(spark, source_of(raw_projects=rows))
    assert_rows_equal(groups_df.select("group_id", "group_size"), [("P000", 300)] * 300)


def test_current_country_risk_does_not_double_count(spark, source_of):
    source = source_of(
        raw_projects=[
            make_project("P1"),
            make_project("P1", datetime(2025, 9, 1), totl_cost_orig="120"),
            make_project("P2", apprvl_dt="1999-01-01", publc_sts_nm="Cerrado"),
        ],
        raw_cpi=make_series("XAA", 2019, [100, 110]) * 2,
        raw_unemployment=make_series("XAA", 2020, [5]) * 3,
    )
    assert_rows_equal(
        exposure.current_country_risk(spark, source).drop(
            "country_name", "country_code"
        ),
        [
            (1999, None, None, None, 1, 0, 100.0),
            (2019, None, None, None, 0, 0, 0.0),
            (2020, 5.0, 10.0, 8.0, 1, 1, 120.0),
        ],
    )
