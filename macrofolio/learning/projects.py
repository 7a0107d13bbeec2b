"""Models that train on historical projects and score recent ones.

Categorical features are hashed, so no vocabulary is collected and unseen categories have no effect.
Training rows with identical features are pre-aggregated into one weighted row, so the optimizer
iterates over distinct feature combinations rather than individual projects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log10,
    rint,
    when,
)

from macrofolio.functions.economics import CANCELLED, CLOSED
from macrofolio.functions.numbers import share
from macrofolio.functions.statistics import clip
from macrofolio.models.current import current_projects
from macrofolio.settings import RECENT_START_YEAR
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint

CATEGORICAL_FEATURES = (
    "country_code",
    "sector",
    "subsector",
    "operation_type",
    "environmental_category",
)

_NUM_HASHED_FEATURES = 2**15
_OPTIMIZER = {"weightCol": "weight", "maxIter": 40, "tol": 1e-4}


def _with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=columns, outputCol="features"
    )
    return hasher.transform(df)


def estimate_costs(
    projects: DataFrame, first_year: int, trend_years: int = 50, log_margin: float = 1.0
) -> DataFrame:
    """Predict project costs from ``first_year`` onward using ridge regression on log cost."""
    cost = col("total_cost_usd")
    is_recent = col("year") >= first_year
    year_offset = clip(col("year") - first_year, -trend_years, trend_years)
    feature_cols = [*CATEGORICAL_FEATURES, "age"]
    features_df = checkpoint(
        projects.filter(col("year").isNotNull() & (cost > 0)).select(
            "project_id", cost, "year", *CATEGORICAL_FEATURES, year_offset.alias("age")
        )
    )
    train_df = checkpoint(
        features_df.filter(~is_recent)
        .groupBy(feature_cols)
        .agg(count("*").alias("weight"), avg(log(cost)).alias("label"))
    )
    num_samples, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()

    test_df = features_df.filter(is_recent)
    if min_label == max_label:
        log_cost = lit(min_label or 0.0)
    else:
        ridge = LinearRegression(
            regParam=1 / num_samples, standardization=False, **_OPTIMIZER
        )
        test_df = ridge.fit(_with_features(train_df, feature_cols)).transform(
            _with_features(test_df, feature_cols)
        )
        log_cost = clip(
            col("prediction"), min_label - log_margin, max_label + log_margin
        )
    return test_df.select("project_id", cost, exp(log_cost).alias("predicted_cost_usd"))


def score_cancellation(projects: DataFrame, first_year: int) -> DataFrame:
    """Predict cancellation probabilities from ``first_year`` onward using logistic regression."""
    status = col("status")
    cost = col("total_cost_usd")
    is_recent = col("year") >= first_year

    def bucket_cost_share(amount: Column) -> Column:
        return rint(clip(share(amount, cost), 0.0, 1.0) * 10)

    local_funding = coalesce("local_counterpart_usd", cost - col("amount_approved_usd"))
    amount_features = {
        "magnitude": floor(log10(cost) * 2).cast("string"),
        "local_tenths": bucket_cost_share(local_funding),
        "split_unknown": bucket_cost_share(local_funding).isNull(),
    }
    feature_cols = [*CATEGORICAL_FEATURES, *amount_features]
    features_df = checkpoint(
        projects.dropna(subset="year")
        .withColumns(amount_features)
        .withColumn(
            "cancelled", when(status.isin(CANCELLED, CLOSED), status == CANCELLED)
        )
        .select("project_id", "year", "cancelled", *feature_cols)
    )
    train_df = checkpoint(
        features_df.filter(~is_recent & col("cancelled").isNotNull())
        .groupBy(*feature_cols, col("cancelled").cast("int").alias("label"))
        .agg(count("*").alias("weight"))
    )
    class_counts = dict(train_df.groupBy("label").sum("weight").collect())
    num_samples = sum(class_counts.values())

    test_df = features_df.filter(is_recent)
    if len(class_counts) < 2:
        probability = lit((class_counts.get(1, 0) + 1) / (num_samples + 2))
    else:
        logit = LogisticRegression(
            regParam=2 / num_samples, standardization=False, **_OPTIMIZER
        )
        test_df = logit.fit(_with_features(train_df, feature_cols)).transform(
            _with_features(test_df, feature_cols)
        )
        probability = vector_to_array(col("probability"))[1]
    return test_df.select("project_id", "cancelled", probability.alias("probability"))


def predict_project_cost(
    spark: SparkSession,
    source: Source,
    first_year: int = RECENT_START_YEAR,
    trend_years: int = 50,
    log_margin: float = 1.0,
) -> DataFrame:
    """Return the actual and predicted cost of each project from ``first_year`` onward.

    The model trains only on earlier projects, using country, sector, type, category and year. Years
    are clipped to within ``trend_years`` of ``first_year`` so typos do not distort the trend.
    Predicted log costs are clipped to within ``log_margin`` of the training label range.
    """
    return estimate_costs(
        current_projects(spark, source), first_year, trend_years, log_margin
    )


def predict_cancellation(
    spark: SparkSession, source: Source, first_year: int = RECENT_START_YEAR
) -> DataFrame:
    """Predict the cancellation probability of each project from ``first_year`` onward.

    The model trains on earlier projects that were closed or cancelled. ``cancelled`` is the
    actual outcome, or null for ongoing projects.
    """
    return score_cancellation(current_projects(spark, source), first_year)
