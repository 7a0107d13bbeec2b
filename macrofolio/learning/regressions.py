"""Per-economy linear regressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    log,
    pandas_udf,
    sqrt,
    struct,
    try_divide,
    when,
)

from macrofolio.functions.kernels import apply_by_length, theil_sen
from macrofolio.functions.statistics import has_variation
from macrofolio.models.current import current_projects
from macrofolio.models.marts import COUNTRY_YEAR
from macrofolio.models.panel import read_member_panel, read_panel, previous_year_value
from macrofolio.models.rules import UNEMPLOYMENT
from macrofolio.portfolio.investment import yearly_investment
from macrofolio.sources.readers import Source

MIN_YEARS = 5

# Regressors are collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-20


def fit_theil_sen_lines(panel: DataFrame) -> DataFrame:
    """Fit a Theil-Sen regression of inflation on unemployment for each economy.

    Pairwise slopes are computed inside the UDF and never materialized as rows.
    """

    @pandas_udf("array<double>")
    def fit_line(x: pd.Series, y: pd.Series) -> pd.Series:
        return apply_by_length(theil_sen, x, y)

    unemployment = col("unemployment_rate")
    inflation = col("inflation_pct")
    coefs = when(
        col("sloped"), fit_line("points.unemployment_rate", "points.inflation_pct")
    )
    return (
        panel.where(unemployment.isNotNull() & inflation.isNotNull())
        .groupBy("country_code")
        .agg(
            count("*").alias("years"),
            has_variation(unemployment).alias("sloped"),
            collect_list(struct(unemployment, inflation)).alias("points"),
        )
        .where(col("years") >= MIN_YEARS)
        .select(
            "country_code",
            "years",
            coefs[0].alias("slope"),
            coefs[1].alias("intercept"),
        )
    )


def regress_on_investment(projects: DataFrame, panel: DataFrame) -> DataFrame:
    """Regress unemployment on the previous year's rate and log investment for each economy.

    The regressors are orthogonalized sequentially for numerical stability when they are
    nearly collinear. All steps share one shuffle by economy.
    """
    lagged_investment_df = (
        yearly_investment(projects)
        .where(col("investment") > 0)
        .select(
            "country_code",
            (col("year") + 1).alias("year"),
            log("investment").alias("spent"),
        )
    )
    observations_df = (
        panel.withColumn("previous", previous_year_value("unemployment_rate"))
        .select(*COUNTRY_YEAR, col("unemployment_rate").alias("rate"), "previous")
        .dropna()
        .join(lagged_investment_df, list(COUNTRY_YEAR))
    )
    window = Window.partitionBy("country_code")
    y, x, z = col("y"), col("x"), col("z")

    def demean(name: str) -> Column:
        return col(name) - avg(name).over(window)

    def fit_slope(target: Column, regressor: Column) -> Column:
        return try_divide(
            F.sum(target * regressor).over(window),
            F.sum(regressor * regressor).over(window),
        )

    y_residual = col("y_left")
    z_residual = col("z_left")
    fitted_df = (
        observations_df.withColumns(
            {"y": demean("rate"), "x": demean("previous"), "z": demean("spent")}
        )
        .withColumns(
            {"y_left": y - fit_slope(y, x) * x, "z_left": z - fit_slope(z, x) * x}
        )
        .withColumn("effect", fit_slope(y_residual, z_residual))
    )

    effect = F.max("effect")
    persistence = try_divide(F.sum((y - col("effect") * z) * x), F.sum(x * x))
    rss = F.sum((y_residual - col("effect") * z_residual) ** 2)
    z_rss = F.sum(z_residual**2)
    is_full_rank = (
        has_variation("previous")
        & has_variation("spent")
        & (z_rss > _COLLINEARITY_TOLERANCE * F.sum(z * z))
    )
    estimates = {
        "intercept": avg("rate")
        - persistence * avg("previous")
        - effect * avg("spent"),
        "persistence": persistence,
        "investment_effect": effect,
        "effect_std_error": sqrt(try_divide(rss, (count("*") - 3) * z_rss)),
    }
    return (
        fitted_df.groupBy("country_code")
        .agg(
            count("*").alias("years"),
            *[
                when(is_full_rank, value).alias(name)
                for name, value in estimates.items()
            ],
        )
        .where(col("years") >= MIN_YEARS)
    )


def inflation_unemployment_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the linear relationship between unemployment and inflation for each economy.

    The median-based Theil-Sen estimator is robust to outliers such as a year of hyperinflation.
    It requires five years of data, and the coefficients are null if unemployment is constant.
    """
    return fit_theil_sen_lines(read_panel(spark, source))


def unemployment_investment_regression(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Test whether higher investment is followed by lower unemployment in each member country.

    ``investment_effect`` is in percentage points per unit of log investment, controlling for the
    previous year's rate (``persistence``). The fit requires five years of data, and the estimates
    are null if the regressors are constant or collinear.
    """
    panel = read_member_panel(spark, source, [UNEMPLOYMENT])
    return regress_on_investment(current_projects(spark, source), panel)
