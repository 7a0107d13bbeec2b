"""Predict a project's sector from its name.

The model is a decision list (Yarowsky, 1994): each unigram and bigram maps to its most frequent
sector, and a name is classified by its most reliable term. The rules are stored in a table and
joined to the names, so there is no limit on the vocabulary size or the number of sectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    upper,
)

from macrofolio.models.current import current_projects
from macrofolio.operators.joins import LookupTable
from macrofolio.settings import RECENT_START_YEAR
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint

# Pseudo-count of negative examples added to every term to down-weight rare terms.
_RELIABILITY_SMOOTHING = 5


def _extract_terms(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of a tokenized name."""
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_union(words, bigrams)


def _most_frequent_sector(examples: DataFrame, *keys: str) -> DataFrame:
    """Return each group's most frequent sector as ``predicted_sector``, with ``reliability``."""
    return (
        examples.groupBy(*keys, "sector")
        .count()
        .groupBy(*keys)
        .agg(
            (F.max("count") / (F.sum("count") + _RELIABILITY_SMOOTHING)).alias(
                "reliability"
            ),
            max_by("sector", struct("count", "sector")).alias("predicted_sector"),
        )
    )


def suggest_sectors(projects: DataFrame, first_year: int) -> DataFrame:
    """Train on labeled project names before ``first_year`` and classify all other names."""
    is_train = (col("sector") != "") & (col("year") < first_year)
    words = regexp_extract_all(upper("project_name"), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    tokenized = checkpoint(
        projects.filter(col("project_name") != "").select(
            "project_id",
            "sector",
            words.alias("words"),
            is_train.eqNullSafe(True).alias("teaches"),
        )
    )
    terms = tokenized.withColumn("term", explode_outer(_extract_terms(col("words"))))

    # The default rule predicts the most frequent sector overall; less reliable rules never apply.
    min_reliability, default = map(
        lit, _most_frequent_sector(tokenized.filter("teaches")).first()
    )
    rules = _most_frequent_sector(terms.filter("teaches"), "term")
    return (
        LookupTable(rules.filter(col("reliability") > min_reliability), ["term"])
        .attach(terms.filter(~col("teaches")).select("project_id", "sector", "term"))
        .groupBy("project_id", "sector")
        .agg(F.max(struct("reliability", "predicted_sector")).alias("best"))
        .withColumn("predicted_sector", coalesce("best.predicted_sector", default))
        .drop("best")
    )


def fill_missing_sector(
    spark: SparkSession, source: Source, first_year: int = RECENT_START_YEAR
) -> DataFrame:
    """Predict sectors from project names, training on the projects before ``first_year``.

    Every named project outside the training set is returned with its reported ``sector``, so
    predictions can be used to impute missing sectors and be validated against known ones.
    """
    return suggest_sectors(current_projects(spark, source), first_year)
