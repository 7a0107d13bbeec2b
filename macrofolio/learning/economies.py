"""Clustering and nearest-neighbour search of economies by recent unemployment and inflation."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    count,
    least,
    lit,
    median,
    posexplode,
    when,
)

from macrofolio.functions.numbers import is_finite
from macrofolio.models.panel import read_panel
from macrofolio.operators.neighbours import nearest_neighbours
from macrofolio.settings import RECENT_START_YEAR
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint
from macrofolio.steps import run_concurrently

MIN_YEARS = 5

_MEDIANS = ["median_unemployment", "median_inflation"]
_KMEANS_STARTS = 3


def economy_profiles(panel: DataFrame, first_year: int) -> DataFrame:
    """Compute median unemployment and inflation per economy since ``first_year``.

    Economies with fewer than ``MIN_YEARS`` observations of either indicator are excluded.
    """
    has_min_years = (
        least(count("unemployment_rate"), count("inflation_pct")) >= MIN_YEARS
    )
    return (
        panel.filter(col("year") >= first_year)
        .groupBy("country_code")
        .agg(
            median("unemployment_rate").alias("median_unemployment"),
            median("inflation_pct").alias("median_inflation"),
            has_min_years.alias("enough"),
        )
        .filter("enough")
        .drop("enough")
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` column; centroid 0 has the lowest unemployment plus inflation.

    Long-tailed inflation can cause poor local optima, so the best of several runs is used.
    Economies whose median inflation overflows are excluded from training and assigned to the
    last cluster if it is positive, otherwise to the first.
    """
    profiles = checkpoint(profiles)
    finite_df, overflow_df = _split_by_overflow(profiles)
    if clusters == 1 or finite_df.isEmpty():
        return profiles.withColumn("cluster", lit(0))

    features_df = finite_df.withColumn("features", array_to_vector(array(*_MEDIANS)))
    estimators = [
        KMeans(k=clusters, seed=seed, initSteps=5, maxIter=100, tol=1e-3)
        for seed in range(_KMEANS_STARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    cluster_id = array_position(lit(sorted_clusters), col("prediction")) - 1
    clustered_df = best_model.transform(features_df).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )
    overflow_cluster_id = when(
        col("median_inflation") > 0, len(centroids) - 1
    ).otherwise(0)
    return clustered_df.union(overflow_df.withColumn("cluster", overflow_cluster_id))


def find_nearest_peers(profiles: DataFrame, peers: int) -> DataFrame:
    """Return each economy's nearest ``peers`` as ``position``, ``peer_code`` and ``distance``.

    Economies whose median inflation overflows are excluded from the nearest-neighbour search.
    Their peers are the economies with the largest absolute inflation, at infinite distance.
    """
    profiles = checkpoint(profiles)
    finite_df, overflow_df = _split_by_overflow(profiles)
    neighbours_df = nearest_neighbours(finite_df.toDF("id", "x", "y"), peers)
    sorted_df = profiles.orderBy(F.abs("median_inflation").desc(), "country_code")
    extreme_codes = lit([row.country_code for row in sorted_df.take(peers + 1)])
    peer_codes = array_remove(extreme_codes.cast("array<string>"), col("country_code"))
    fallback_df = overflow_df.select(
        "country_code", posexplode(F.slice(peer_codes, 1, peers))
    )
    fallback_df = fallback_df.select(
        "country_code", col("pos") + 1, "col", lit(math.inf)
    )
    return neighbours_df.union(fallback_df).toDF(
        "country_code", "position", "peer_code", "distance"
    )


def _split_by_overflow(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    has_finite_inflation = is_finite("median_inflation")
    return profiles.filter(has_finite_inflation), profiles.filter(~has_finite_inflation)


def economy_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 4,
    first_year: int = RECENT_START_YEAR,
) -> DataFrame:
    """Group economies into ``clusters`` by median unemployment and inflation since ``first_year``.

    Cluster 0 has the lowest combined unemployment and inflation. An economy needs at least five
    years of data for each indicator.
    """
    return cluster_profiles(
        economy_profiles(read_panel(spark, source), first_year), clusters
    )


def approx_peer_economies(
    spark: SparkSession,
    source: Source,
    peers: int = 5,
    first_year: int = RECENT_START_YEAR,
) -> DataFrame:
    """Find the nearest ``peers`` for each economy, ranked by distance.

    Distance is based on median unemployment and inflation since ``first_year``. The search is
    exact, but ties are broken arbitrarily.
    """
    return find_nearest_peers(
        economy_profiles(read_panel(spark, source), first_year), peers
    )
