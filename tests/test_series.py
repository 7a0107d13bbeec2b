"""Tests for time series analyses with no SQL spec.

Results are compared with brute-force solutions and synthetic ground truth.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from macrofolio.series import prices, risk, subannual, unemployment
from tests.support import (
    assert_quantiles,
    assert_rows_equal,
    group_by_key,
    make_observation,
    collect_sorted_rows,
    run_spec,
    make_series,
)


def test_trend_matches_penalized_least_squares_solution(spark, messy_source):
    interpolated = run_spec(messy_source, "interpolate_series").filter(
        "indicator = 'unemployment'"
    )
    expected = []
    for code, points in group_by_key(
        interpolated.select("country_code, year, value").fetchall()
    ).items():
        years, rates = zip(*sorted(points))
        identity = np.eye(len(years))
        penalty = np.diff(identity, 2, axis=0)
        trend = np.linalg.solve(identity + 100 * penalty.T @ penalty, rates)
        expected += [(code, *row) for row in zip(years, rates, trend.tolist())]
    assert_rows_equal(unemployment.unemployment_trend(spark, messy_source), expected)


def test_fixed_effects_match_least_squares_fit(spark, messy_source):
    rows = collect_sorted_rows(
        unemployment.unemployment_year_effects(spark, messy_source)
    )
    observed = run_spec(messy_source, "country_year_panel").filter(
        "unemployment_rate IS NOT NULL"
    )
    expected = observed.select("country_code, year, unemployment_rate").fetchall()
    assert_rows_equal([row[:3] for row in rows], expected)

    codes, years, rates, _, fitted = map(np.array, zip(*rows))
    design_matrix = np.hstack(
        [keys[:, None] == np.unique(keys) for keys in (codes, years)]
    ).astype(float)
    assert np.allclose(fitted, design_matrix @ np.linalg.lstsq(design_matrix, rates)[0])


def test_year_effects_have_zero_mean_per_connected_component(spark, source_of):
    rows = (
        make_series("A", 2000, [4, 6])
        + make_series("B", 2001, [10, 13])
        + make_series("C", 1990, [1, 3])
    )
    fitted_df = unemployment.unemployment_year_effects(
        spark, source_of(raw_unemployment=rows)
    )
    expected_levels = [("A", 6.25), ("B", 10.25), ("C", 2.0)]
    assert_rows_equal(
        fitted_df.select("country_code", "economy_level"), expected_levels * 2
    )


def test_fixed_effects_fit_handles_many_distinct_years(spark, source_of):
    rates = [5 + year % 7 for year in range(1500)]
    rows = make_series("A", 1000, rates) + make_series(
        "B", 2000, [rate + 2 for rate in rates[1000:1020]]
    )
    fitted_df = unemployment.unemployment_year_effects(
        spark, source_of(raw_unemployment=rows)
    )
    assert_rows_equal(
        fitted_df.select("year", "fitted_rate"),
        fitted_df.select("year", "unemployment_rate"),
    )


@pytest.mark.parametrize(("start", "base_age"), [(120, 2), (120, 5), (10, 0)])
def test_splicing_detects_earlier_base_years_and_upward_rebasing(
    spark, source_of, start, base_age
):
    rng = random.Random(0)
    rows = []
    expected_changes = set()
    for economy in range(150):
        cpi = start * np.cumprod([1 + rng.gauss(0.05, 0.02) for _ in range(30)])
        break_idx = rng.randrange(8, 28)
        if economy % 3 == 1:
            cpi[break_idx:] *= 100 / cpi[break_idx - base_age]
            expected_changes.add((f"E{economy}", 1990 + break_idx))
        elif economy % 3 == 2:
            cpi[break_idx:] *= rng.uniform(1.3, 3)
        rows += make_series(f"E{economy}", 1990, cpi.round(2).tolist())
    spliced_df = prices.splice_cpi_base_changes(spark, source_of(raw_cpi=rows))
    detected_changes = set(
        collect_sorted_rows(spliced_df.filter("base_change"), "country_code", "year")
    )
    assert len(detected_changes ^ expected_changes) <= 0.03 * len(expected_changes)


def test_splicing_links_rebased_index_and_preserves_real_shocks(spark, source_of):
    baseline = [100 * 1.05**year for year in range(20)]
    rebased = [
        value / baseline[12] * 100 if i >= 12 else value
        for i, value in enumerate(baseline)
    ]
    series_by_code = {
        "REBASED": rebased,
        "IN A GAP": [None if i == 12 else value for i, value in enumerate(rebased)],
        "SHOCK": [value * 3 if i >= 12 else value for i, value in enumerate(baseline)],
        "SLIPPED": [
            value * 100 if i == 12 else value for i, value in enumerate(baseline)
        ],
        "SHORT": [100],
    }
    rows = [
        row
        for code, values in series_by_code.items()
        for row in make_series(code, 2000, values)
    ]
    spliced_rows = prices.splice_cpi_base_changes(
        spark, source_of(raw_cpi=rows)
    ).collect()

    detected_changes = {
        (row.country_code, row.year) for row in spliced_rows if row.base_change
    }
    assert detected_changes == {("REBASED", 2012), ("IN A GAP", 2013)}
    assert len(spliced_rows) == len(rows)
    for row in spliced_rows:
        rebased_cpi = 100 * 1.05 ** (row.year - 2012)
        has_base_change = row.country_code in dict(detected_changes)
        assert row.spliced_cpi == pytest.approx(
            rebased_cpi if has_base_change else row.cpi_value
        )


def test_splicing_detects_injected_base_changes_in_noisy_series(spark, source_of):
    rng = random.Random(0)
    rows = []
    expected_changes = set()
    for economy in range(200):
        cpi = 100 * np.cumprod([1 + rng.gauss(0.05, 0.02) for _ in range(30)])
        if economy % 2:
            break_idx = rng.randrange(8, 28)
            cpi[break_idx:] = cpi[break_idx:] / cpi[break_idx] * 100
            expected_changes.add((f"E{economy}", 1990 + break_idx))
        rows += make_series(f"E{economy}", 1990, cpi.round(2).tolist())
    spliced_df = prices.splice_cpi_base_changes(spark, source_of(raw_cpi=rows))
    detected_changes = set(
        collect_sorted_rows(spliced_df.filter("base_change"), "country_code", "year")
    )
    assert len(detected_changes ^ expected_changes) <= 0.03 * len(expected_changes)


def test_annual_cpi_is_validated_against_monthly_mean(spark, source_of):
    monthly_rows = [
        make_observation("XAA", f"{year}-{month:02d}", 100 + month)
        for year, count in ((2020, 12), (2021, 11), (2022, 12))
        for month in range(1, count + 1)
    ]
    source = source_of(raw_cpi=monthly_rows + make_series("XAA", 2020, [115, 1, 1065]))
    report_df = subannual.check_annual_prices(spark, source)
    assert_rows_equal(
        report_df.select("year", "mean_month", "consistent"),
        [(2020, 106.5, True), (2022, 106.5, False)],
    )


def test_indicator_bands_approximate_exact_quantiles(spark, medium_source):
    measures = run_spec(medium_source, "panel_measures").select("year, measure, value")
    values_by_group = group_by_key(measures.fetchall(), 2)
    bands = risk.approx_indicator_bands(spark, medium_source).collect()
    assert len(bands) == len(values_by_group)
    for band in bands:
        values = [value for (value,) in values_by_group[band.year, band.measure]]
        assert band.economies == len(values)
        assert_quantiles({0.1: band.p10, 0.5: band.p50, 0.9: band.p90}, values)


@pytest.mark.parametrize(
    "job",
    [
        unemployment.unemployment_trend,
        unemployment.unemployment_year_effects,
        prices.splice_cpi_base_changes,
        risk.approx_indicator_bands,
    ],
)
def test_empty_input_returns_no_rows(spark, source_of, job):
    assert job(spark, source_of()).collect() == []
