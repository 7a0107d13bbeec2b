"""Detect duplicate projects: the same operation registered under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, struct, when

from macrofolio.functions.text import normalize_name
from macrofolio.models.current import current_projects
from macrofolio.operators.components import connected_components
from macrofolio.operators.groups import with_group_aggregates
from macrofolio.operators.hot_keys import find_hot_keys
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint


def group_duplicates(projects_df: DataFrame) -> DataFrame:
    """Group projects that match, directly or transitively, within each country-year.

    Two projects match if they have the same normalized name, or the same approval date, subsector
    and cost. Each project is linked to the minimum id sharing its match key, so a key shared by n
    projects produces n - 1 edges between distinct projects.
    """
    name = col("name")
    cost = col("total_cost_usd")
    # Only the last field of a match key is free text, so concatenation cannot cause collisions.
    name_key = when(name != "", concat(lit("name|"), name))
    terms = [
        col("approval_date").cast("string"),
        lit("|"),
        cost.cast("string"),
        lit("|"),
    ]
    terms_key = when(cost > 0, concat(lit("terms|"), *terms, "subsector"))

    group_keys = ["country_code", "year", "trait"]
    match_keys_df = checkpoint(
        projects_df.dropna(subset="year")
        .withColumn("name", normalize_name("project_name"))
        .withColumn("trait", explode(array(name_key, terms_key)))
        .dropna(subset="trait")
        .select("project_id", *group_keys)
    )
    edges_df = with_group_aggregates(
        match_keys_df,
        group_keys,
        find_hot_keys(match_keys_df, group_keys),
        least_id=F.min("project_id"),
    ).select(
        struct("project_id", "country_code", "year").alias("project"),
        struct(col("least_id").alias("project_id"), "country_code", "year").alias(
            "partner"
        ),
    )
    return connected_components(edges_df, "project", "partner").select(
        "node.*",
        col("component.project_id").alias("group_id"),
        col("size").alias("group_size"),
    )


def duplicate_project_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group current projects that appear to be the same operation under different ids.

    These pass the uniqueness test, but their cost is counted more than once. Only projects with at
    least one duplicate are returned; ``group_id`` is the minimum project id in the group.
    """
    return group_duplicates(current_projects(spark, source))
