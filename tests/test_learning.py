"""Tests for fitted models: holdout accuracy, target leakage and degenerate inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, log, replace, upper, when

from macrofolio.learning import economies, forecast, sectors, surges
from macrofolio.learning.projects import (
    estimate_costs,
    predict_cancellation,
    predict_project_cost,
    score_cancellation,
)
from macrofolio.models.current import current_projects
from macrofolio.operators.frames import create_literal_df
from macrofolio.sources.scratch import checkpoint
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows_equal,
    group_by_key,
    make_project,
    collect_sorted_rows,
    run_spec,
    make_series,
)


@pytest.fixture(scope="module")
def projects(spark, medium_source):
    return checkpoint(current_projects(spark, medium_source))


def with_holdout_value(projects_df, column: str, value):
    """Return the projects with `column` set to `value` in every holdout row."""
    is_holdout = ~(col("year") < 2016).eqNullSafe(True)
    return projects_df.withColumn(
        column, when(is_holdout, value).otherwise(col(column))
    )


def columns(df, *names: str) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*collect_sorted_rows(df, *names))]


def test_cost_estimates_beat_mean_baseline_without_target_leakage(projects):
    column_names = ("project_id", "total_cost_usd", "predicted_cost_usd")
    _, cost, predicted = columns(estimate_costs(projects, 2016), *column_names)
    mean_log_cost = (
        projects.filter("year < 2016").agg(avg(log("total_cost_usd"))).first()[0]
    )
    assert len(cost) > 1000
    assert np.linalg.norm(np.log(predicted / cost)) <= 0.55 * np.linalg.norm(
        np.log(cost) - mean_log_cost
    )

    scaled_df = with_holdout_value(
        projects, "total_cost_usd", col("total_cost_usd") * 9
    )
    assert np.allclose(
        columns(estimate_costs(scaled_df, 2016), *column_names)[2], predicted
    )


def test_cancellation_scores_meet_auc_threshold_without_target_leakage(projects):
    column_names = ("project_id", "cancelled", "probability")
    _, labels, probabilities = columns(
        score_cancellation(projects, 2016), *column_names
    )
    positives, negatives = (
        probabilities[np.equal(labels, label)] for label in (True, False)
    )
    assert len(positives) + len(negatives) > 1000
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.72
    assert (
        abs(
            np.mean([*positives, *negatives])
            - len(positives) / (len(positives) + len(negatives))
        )
        <= 0.05
    )

    relabeled_df = with_holdout_value(projects, "status", "Cancelado")
    assert np.allclose(
        columns(score_cancellation(relabeled_df, 2016), *column_names)[2], probabilities
    )


def test_sector_predictions_are_accurate_and_case_insensitive(projects):
    predictions = sectors.suggest_sectors(projects, 2016).collect()
    is_correct = [
        row.sector == row.predicted_sector for row in predictions if row.sector
    ]
    assert len(is_correct) > 1000 and np.mean(is_correct) >= 0.7

    reformatted_name = replace(upper("project_name"), lit(" "), lit("  "))
    modified_df = with_holdout_value(
        with_holdout_value(projects, "sector", "Otro"), "project_name", reformatted_name
    )
    assert_rows_equal(
        sectors.suggest_sectors(modified_df, 2016).drop("sector"),
        [(row.project_id, row.predicted_sector) for row in predictions],
    )


@pytest.mark.parametrize("earlier", [0, 1])
def test_project_models_handle_zero_or_one_training_row(spark, source_of, earlier):
    training_row = make_project("old", apprvl_dt="2000-01-01", publc_sts_nm="Cerrado")
    source = source_of(
        raw_projects=[
            make_project(oper_nm="¿?", sector_nm=None),
            *[training_row] * earlier,
        ]
    )
    (cost_row,) = predict_project_cost(spark, source).collect()
    (cancellation_row,) = predict_cancellation(spark, source).collect()
    (sector_row,) = sectors.fill_missing_sector(spark, source).collect()
    assert 0 < cost_row.predicted_cost_usd < math.inf
    assert 0 < cancellation_row.probability < 1
    assert sector_row.predicted_sector == ("Agua" if earlier else None)


def test_all_holdout_projects_are_scored_on_messy_data(spark, messy_source):
    holdout = run_spec(messy_source, "current_projects").filter("year >= 2016")
    costs = dict(holdout.select("project_id, total_cost_usd").fetchall())
    cost_rows = collect_sorted_rows(predict_project_cost(spark, messy_source))
    assert_rows_equal(
        [row[:2] for row in cost_rows], [row for row in costs.items() if row[1] > 0]
    )
    assert all(0 < predicted < math.inf for _, _, predicted in cost_rows)
    cancellation_rows = collect_sorted_rows(predict_cancellation(spark, messy_source))
    assert sorted(row[0] for row in cancellation_rows) == sorted(costs)
    assert all(0 <= probability <= 1 for _, _, probability in cancellation_rows)


def test_forecasts_beat_naive_baseline(spark, medium_source):
    forecast_df = forecast.forecast_inflation(spark, medium_source)
    previous, actual, predicted = columns(
        forecast_df, "previous_pct", "actual_pct", "predicted_pct"
    )
    assert len(actual) > 1000 and np.isfinite(predicted).all()
    model_error, naive_error = (
        np.minimum(abs(estimate - actual), 20).mean()
        for estimate in (predicted, previous)
    )
    assert model_error < naive_error


def test_forecast_has_no_target_leakage(spark, source_of):
    rng = random.Random(0)
    cpi_values = np.cumprod([1 + rng.random() / 10 for _ in range(20)]).tolist()

    def run_forecast(last_value: float) -> list[tuple]:
        source = source_of(raw_cpi=make_series("XAA", 2000, [*cpi_values, last_value]))
        return collect_sorted_rows(
            forecast.forecast_inflation(spark, source), "year", "predicted_pct"
        )

    baseline = run_forecast(cpi_values[-1])
    assert [year for year, _ in baseline] == list(range(2016, 2021))
    assert run_forecast(1e300) == baseline


def test_clusters_are_compact_and_converged(spark, medium_source):
    rows = collect_sorted_rows(economies.economy_clusters(spark, medium_source))
    assert_rows_equal(
        [row[:3] for row in rows],
        run_spec(medium_source, "economy_profiles").fetchall(),
    )
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * len(points) * points.var(
        axis=0
    ).sum()


def test_identical_profiles_share_a_cluster(spark, source_of):
    rates = {"A": 5, "B": 5, "C": 9}
    source = source_of(
        raw_cpi=[row for code in rates for row in make_series(code, 2015, [100] * 6)],
        raw_unemployment=[
            row for code in rates for row in make_series(code, 2016, [rates[code]] * 5)
        ],
    )
    clusters_df = economies.economy_clusters(spark, source)
    assert_rows_equal(
        clusters_df.select("country_code", "cluster"), [("A", 0), ("B", 0), ("C", 1)]
    )


def test_clustering_and_peer_search_handle_infinite_inflation(spark):
    rows = [("A", 5.0, 1.0), ("B", 5.0, 2.0), ("C", 5.0, 90.0), ("D", 5.0, math.inf)]
    schema = "country_code string, median_unemployment double, median_inflation double"
    profiles_df = create_literal_df(spark, rows, schema)
    clusters_df = economies.cluster_profiles(profiles_df, 2).select(
        "country_code", "cluster"
    )
    assert_rows_equal(clusters_df, [("A", 0), ("B", 0), ("C", 1), ("D", 1)])
    expected = [
        ("A", 1, "B", 1.0),
        ("B", 1, "A", 1.0),
        ("C", 1, "B", 88.0),
        ("D", 1, "C", math.inf),
    ]
    assert_rows_equal(economies.find_nearest_peers(profiles_df, 1), expected)


def test_peers_match_exact_nearest_neighbours(spark, medium_source):
    profiles = run_spec(medium_source, "economy_profiles").fetchall()
    points = {code: point for code, *point in profiles}
    peers = group_by_key(
        collect_sorted_rows(economies.approx_peer_economies(spark, medium_source))
    )
    assert peers.keys() == points.keys()
    for code, peer_rows in peers.items():
        expected = sorted(math.dist(points[code], point) for point in points.values())[
            1:6
        ]
        assert [distance for _, _, distance in peer_rows] == pytest.approx(expected)
        assert [
            math.dist(points[code], points[peer]) for _, peer, _ in peer_rows
        ] == pytest.approx(expected)


def test_causal_effect_separates_treatment_from_common_shock(spark, source_of):
    years = range(2000, 2016)

    def make_rates(code: str, baseline: float, effect: float) -> list[tuple]:
        return make_series(
            code, 2000, [baseline + (year > 2010) * (3 + effect) for year in years]
        )

    source = source_of(
        raw_projects=[
            make_project(
                f"{code}{year}",
                cntry_cd=code,
                apprvl_dt=f"{year}-01-01",
                totl_cost_orig=cost,
            )
            for year, cost in (dict.fromkeys(years, "100") | {2010: "900"}).items()
            for code in ("AA", "BB")
        ],
        raw_unemployment=[
            *make_rates("XAA", 10, -2),
            *make_rates("XAA-00001", 10, -2),
            *make_rates("XBB", 25, -15),
            *make_rates("E0-00001", 10, 0),
            *make_rates("UNLIKE", 40, 5),
            *[row for control in range(6) for row in make_rates(f"E{control}", 10, 0)],
        ],
    )
    matched_row, unmatched_row = (
        surges.investment_causal_effect(spark, source).sort("country_code").collect()
    )
    assert (unmatched_row.country_code, unmatched_row.matched) == ("XBB", False)
    assert (matched_row.country_code, matched_row.surge_year) == ("XAA", 2010)
    assert (matched_row.matched, matched_row.controls, matched_row.control_change) == (
        True,
        6,
        3.0,
    )
    assert matched_row.effect == matched_row.mean_effect == -2.0
    assert matched_row.placebo == matched_row.mean_placebo == 0.0


def test_causal_effect_is_not_attenuated_at_high_baseline(spark, source_of):
    costs = dict.fromkeys(range(2000, 2016), "100") | {2010: "900"}
    source = source_of(
        raw_projects=[
            make_project(str(year), apprvl_dt=f"{year}-01-01", totl_cost_orig=cost)
            for year, cost in costs.items()
        ],
        raw_unemployment=[
            *[
                row
                for code in ("XAA", "XAA/1")
                for row in make_series(code, 2000, [60] * 11 + [52] * 5)
            ],
            *[
                row
                for control in range(6)
                for row in make_series(f"E-{control}", 2000, [60] * 16)
            ],
        ],
    )
    (result,) = surges.investment_causal_effect(
        spark, source, area_separator="/"
    ).collect()
    assert (result.before, result.after, result.controls) == (60, 52, 6)
    assert result.effect == result.mean_effect == result.median_effect == -8


@pytest.mark.parametrize(
    "job",
    [
        economies.economy_clusters,
        economies.approx_peer_economies,
        forecast.forecast_inflation,
        surges.investment_causal_effect,
    ],
)
def test_output_is_finite_for_messy_input_and_empty_for_empty_input(
    spark, source_of, job
):
    tables = generate_messy_tables()
    tables["raw_projects"].append(
        make_project("surge", apprvl_dt="2015-01-01", totl_cost_orig="1e9")
    )
    rows = job(spark, source_of(**tables)).collect()
    assert rows and all(
        math.isfinite(v) for row in rows for v in row if isinstance(v, float)
    )
    assert job(spark, source_of()).collect() == []
