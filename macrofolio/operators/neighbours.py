"""Exact k-nearest-neighbour search over 2D points, without a cross join."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, pandas_udf, row_number

from macrofolio import settings
from macrofolio.operators.joins import skew_join
from macrofolio.operators.kdtree import KdTree, find_k_nearest
from macrofolio.sources.scratch import checkpoint

_COORDINATE_COLUMNS = ["x", "y"]
_SAMPLES_PER_TILE = 32


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, excluding the point itself.

    The input needs ``id`` and finite ``x`` and ``y``. Returns ``id``, ``position`` (1-based),
    ``neighbour`` and ``distance``. The plane is partitioned into tiles with similar point counts.
    Searching a point's own tile bounds its search radius, and only the tiles within that radius
    are then searched.
    """
    points = checkpoint(points)
    k_with_self = k + 1
    # Rows with the same coordinates are interchangeable as neighbours and have the same
    # neighbours, so query each location once and keep at most k + 1 of its rows as candidates.
    rank_in_location = row_number().over(
        Window.partitionBy(_COORDINATE_COLUMNS).orderBy("id")
    )
    candidates_df = checkpoint(
        points.withColumn("nth", rank_in_location).where(col("nth") <= k_with_self)
    )
    tile_tree = _build_tile_tree(candidates_df)

    @pandas_udf("bigint")
    def assign_tile(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(tile_tree.leaf_of(np.column_stack([x, y])))

    def route_queries(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        locations = tile_pdf.loc[tile_pdf["nth"] == 1, _COORDINATE_COLUMNS]
        _, distances = find_k_nearest(
            locations.to_numpy(), tile_pdf[_COORDINATE_COLUMNS].to_numpy(), k_with_self
        )
        target_tiles = tile_tree.reach(locations.to_numpy(), distances[:, -1])
        return pd.concat(
            locations.iloc[query_indices].assign(visited=leaf)
            for leaf, query_indices in target_tiles
        )

    def search_tile(queries_pdf: pd.DataFrame, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values("id")
        indices, distances = find_k_nearest(
            queries_pdf[_COORDINATE_COLUMNS].to_numpy(),
            tile_pdf[_COORDINATE_COLUMNS].to_numpy(),
            k_with_self,
        )
        query_indices, rank = np.nonzero(indices >= 0)
        return queries_pdf.iloc[query_indices][_COORDINATE_COLUMNS].assign(
            distance=distances[query_indices, rank],
            neighbour=tile_pdf["id"].to_numpy()[indices[query_indices, rank]],
        )

    tiled_df = checkpoint(
        candidates_df.withColumn("tile", assign_tile(*_COORDINATE_COLUMNS))
    )
    queries_df = tiled_df.groupBy("tile").applyInPandas(
        route_queries, "x double, y double, visited bigint"
    )
    matches_df = (
        queries_df.groupBy("visited")
        .cogroup(tiled_df.toDF(*tiled_df.columns).groupBy("tile"))
        .applyInPandas(
            search_tile, "x double, y double, distance double, neighbour string"
        )
    )
    nearest_by_location_df = _select_k_nearest(
        matches_df, _COORDINATE_COLUMNS, k_with_self
    ).drop("position")
    neighbours_df = skew_join(
        points, nearest_by_location_df, _COORDINATE_COLUMNS, "inner"
    ).where("id != neighbour")
    return _select_k_nearest(neighbours_df, ["id"], k).select(
        "id", "position", "neighbour", "distance"
    )


def _select_k_nearest(candidates_df: DataFrame, keys: list[str], k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy(keys).orderBy("distance", "neighbour")
    )
    return candidates_df.withColumn("position", position).where(col("position") <= k)


def _build_tile_tree(points: DataFrame) -> KdTree:
    """Build tile boundaries from a sample. They affect load balancing but not distances."""
    spark = points.sparkSession
    num_points = points.count()
    min_tiles = math.ceil(num_points / settings.rows_per_task(spark))
    num_tiles = max(min_tiles, settings.shuffle_partitions(spark))
    fraction = num_tiles * _SAMPLES_PER_TILE / max(num_points, 1)
    sampled_points = (
        points.select(_COORDINATE_COLUMNS).sample(min(fraction, 0.5), seed=0).collect()
    )
    return KdTree(np.array(sampled_points).reshape(-1, 2), _SAMPLES_PER_TILE)
