"""Project terms: financing mix and time from approval to signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, percentile, try_divide, when

from macrofolio.functions.numbers import share
from macrofolio.models.current import current_projects
from macrofolio.sources.readers import Source

# One dollar, plus half a cent so that rounding error cannot flag a difference of exactly $1.
BALANCE_TOLERANCE_USD = 1.005

_GROUP_KEYS = ["country_code", "operation_type"]


def split_financing(projects: DataFrame) -> DataFrame:
    """Sum approved and counterpart amounts per country and operation type, where both are set."""
    approved = col("amount_approved_usd")
    counterpart = col("local_counterpart_usd")
    cost = col("total_cost_usd")
    is_complete = approved.isNotNull() & counterpart.isNotNull()
    approved_sum, counterpart_sum, cost_sum = (
        F.sum(when(is_complete, amount)) for amount in (approved, counterpart, cost)
    )
    is_unbalanced = F.abs(approved + counterpart - cost) > BALANCE_TOLERANCE_USD
    return projects.groupBy(_GROUP_KEYS).agg(
        F.count("*").alias("projects"),
        count_if(is_complete).alias("complete_projects"),
        approved_sum.alias("approved_usd"),
        counterpart_sum.alias("counterpart_usd"),
        cost_sum.alias("cost_usd"),
        share(counterpart_sum, cost_sum).alias("counterpart_share"),
        count_if(is_unbalanced).alias("unbalanced_projects"),
    )


def summarize_delays(projects: DataFrame) -> DataFrame:
    """Summarize the days from approval to signature per country and operation type.

    Exact quantiles are computed from a histogram of whole days, whose size is bounded by the
    date range regardless of how many projects a group has.
    """
    days, count = col("days"), col("count")
    delay = datediff(
        col("signature_date").cast("date"), col("approval_date").cast("date")
    )
    histogram = (
        projects.groupBy(*_GROUP_KEYS, delay.alias("days"))
        .count()
        .dropna(subset="days")
    )
    valid_count = when(days >= 0, count).otherwise(0)
    quantiles = percentile(days, [0.5, 0.9], valid_count)
    return histogram.groupBy(_GROUP_KEYS).agg(
        F.sum(valid_count).alias("projects"),
        F.sum(count - valid_count).alias("signed_early"),
        try_divide(F.sum(days * valid_count), F.sum(valid_count)).alias("mean_days"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
    )


def financing_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report bank and local counterpart financing per country and operation type.

    The sums include only projects that have both amounts. A project counts as unbalanced if the
    sum of the two differs from its total cost by more than a dollar.
    """
    return split_financing(current_projects(spark, source))


def signature_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Report the days from approval to signature per country and operation type.

    Projects signed before their approval are data errors; they are counted as ``signed_early``
    and excluded from the other statistics.
    """
    return summarize_delays(current_projects(spark, source))
