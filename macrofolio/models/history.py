"""Point-in-time history: project versions and indicator vintages, derived from load timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    max_by,
    size,
    struct,
    when,
)

from macrofolio.models.current import (
    READING_KEY,
    latest_reading_agg,
    read_annual_readings,
    filter_trackable_projects,
)
from macrofolio.models.rules import PROJECTS
from macrofolio.operators.frames import max_row_per_key, named_struct
from macrofolio.operators.hot_keys import HotKeys, find_hot_keys
from macrofolio.operators.ordered import OrderedScan
from macrofolio.sources.readers import Source, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN
from macrofolio.sources.scratch import checkpoint

VINTAGE_DATES = ("2025-04-01", "2025-07-01", "2025-10-01", "2026-01-01")

_PROJECT_KEY = ["oper_num"]


def _find_hot_projects(raw_df: DataFrame) -> HotKeys | None:
    return find_hot_keys(raw_df.dropna(subset=_PROJECT_KEY), _PROJECT_KEY)


def _detect_state_changes(raw_df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Return loads whose ``state`` (status and cost) differs from the previous one (``before``)."""
    loads = max_row_per_key(
        filter_trackable_projects(raw_df), [*_PROJECT_KEY, LOAD_TIMESTAMP_COLUMN], []
    ).select(
        *_PROJECT_KEY,
        col(LOAD_TIMESTAMP_COLUMN).alias("valid_from"),
        named_struct(status=col("publc_sts_nm"), total_cost_usd=PROJECTS.value).alias(
            "state"
        ),
    )
    lag_scan = OrderedScan(
        _PROJECT_KEY, ["valid_from"], previous={"before": col("state")}
    )
    with_previous = lag_scan.apply(checkpoint(loads) if hot_keys else loads, hot_keys)
    return with_previous.filter(~col("state").eqNullSafe(col("before")))


def build_status_versions(raw_df: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive project loads with equal status and cost."""
    hot_keys = _find_hot_projects(raw_df)
    version_scan = OrderedScan(
        _PROJECT_KEY,
        ["valid_from"],
        following={"valid_to": col("valid_from")},
        running={"version": lit(1)},
    )
    changes = _detect_state_changes(raw_df, hot_keys).drop("before")
    return version_scan.apply(
        checkpoint(changes) if hot_keys else changes, hot_keys
    ).select(
        col("oper_num").alias("project_id"),
        col("version").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def count_transitions(raw_df: DataFrame) -> DataFrame:
    """Aggregate project transition counts and cost changes by previous and new status."""
    old_state = col("before")
    new_state = col("state")
    cost_change = new_state["total_cost_usd"] - old_state["total_cost_usd"]
    return (
        _detect_state_changes(raw_df, _find_hot_projects(raw_df))
        .filter(old_state.isNotNull())
        .groupBy(
            old_state["status"].alias("from_status"),
            new_state["status"].alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_if(cost_change > 0).alias("cost_increases"),
            count_if(cost_change < 0).alias("cost_cuts"),
            F.sum(cost_change).alias("cost_change_usd"),
        )
    )


def count_revisions(readings: DataFrame) -> DataFrame:
    """Summarize revisions between the first and latest loaded values, per indicator and year."""
    negated_load_time = lit("1970-01-01").cast("timestamp_ntz") - col("loaded_at")
    first_release = F.max(
        struct(negated_load_time, "record_date", "value", "loaded_at")
    )
    first, latest = col("first"), col("now")
    lag_days = datediff(
        latest["loaded_at"].cast("date"), first["loaded_at"].cast("date")
    )
    return (
        readings.groupBy(*READING_KEY)
        .agg(first_release.alias("first"), latest_reading_agg().alias("now"))
        .groupBy("indicator", "year")
        .agg(
            count("*").alias("economies"),
            count_if(latest["value"] > first["value"]).alias("revised_up"),
            count_if(latest["value"] < first["value"]).alias("revised_down"),
            avg(when(latest["value"] != first["value"], lag_days)).alias(
                "mean_days_to_revision"
            ),
        )
    )


def build_vintages(readings: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return each series' latest year at the start of each date, with as-of and current values.

    Only a year's latest load between two as-of dates is ever visible, so pre-aggregation shrinks
    each series before it is shuffled to a single task. The dates are exploded after the last sort
    to keep sort inputs small.
    """
    as_of_dates = array_distinct(array(*[lit(date).cast("date") for date in dates]))
    series_key = ["indicator", "country_code"]

    def get_dates_after(ts_column: str) -> Column:
        return F.filter(
            as_of_dates, lambda as_of: col(ts_column) < as_of.cast("timestamp_ntz")
        )

    releases = (
        readings.groupBy(
            *READING_KEY, size(get_dates_after("loaded_at")).alias("later_days")
        )
        .agg(latest_reading_agg().alias("newest"))
        .select(*READING_KEY, "newest.loaded_at", "newest.value")
    )
    latest_first_window = Window.partitionBy(*READING_KEY).orderBy(desc("loaded_at"))
    effective_dates = array_except(
        get_dates_after("loaded_at"), get_dates_after("replaced_at")
    )
    return (
        releases.repartition(*series_key)
        .select(
            "*",
            lag("loaded_at").over(latest_first_window).alias("replaced_at"),
            F.first("value").over(latest_first_window).alias("value_now"),
        )
        .withColumn("as_of", explode(effective_dates))
        .groupBy("as_of", *series_key)
        .agg(
            F.max("year").alias("year"),
            max_by("value", "year").alias("value_then"),
            max_by("value_now", "year").alias("value_now"),
            count("*").alias("years_known"),
        )
    )


def project_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of each project's status and cost from repeated loads.

    A version starts at the load where either changes and is valid until the next version; the
    current version has a null ``valid_to``. Reverting to an earlier state also starts a version.
    """
    return build_status_versions(read_table(spark, source, PROJECTS.table))


def indicator_vintages(
    spark: SparkSession, source: Source, dates: Sequence[str] = VINTAGE_DATES
) -> DataFrame:
    """Return point-in-time snapshots of each series' latest reading.

    Each row holds, for one date, indicator and country, the latest year loaded before that date,
    its value as of that date and its current value.
    """
    return build_vintages(read_annual_readings(spark, source), dates)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count project status transitions and summarize the associated cost changes.

    Rows where ``from_status`` equals ``to_status`` represent cost-only changes.
    """
    return count_transitions(read_table(spark, source, PROJECTS.table))


def indicator_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the reliability of first releases by revision count, direction and lag."""
    return count_revisions(read_annual_readings(spark, source))
