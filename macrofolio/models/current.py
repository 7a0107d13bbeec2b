"""Current-state tables: the latest version of each project and each indicator value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from macrofolio.functions.dates import YEAR, parse_four_digit_year
from macrofolio.functions.numbers import finite_or_null, is_finite
from macrofolio.functions.text import matches, trim_unicode_spaces
from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import INDICATORS, PROJECTS, IndicatorSourceRules
from macrofolio.models.staging import read_indicators, stage_indicators, cast_projects
from macrofolio.operators.frames import max_row_per_key, with_computed_columns
from macrofolio.sources.readers import RawRows, Source, read_prepared, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN

CURRENT_PROJECTS = "current_projects"
LATEST_INDICATORS = "latest_indicators"

READING_KEY = ("indicator", "country_code", "year")


def filter_trackable_projects(raw_df: DataFrame) -> DataFrame:
    """Keep raw project rows that pass staging validation and have an ID and a finite cost."""
    return raw_df.filter(
        col("oper_num").isNotNull() & PROJECTS.passes() & is_finite(PROJECTS.value)
    )


def get_latest_projects(raw_df: DataFrame, countries: CountryLookup) -> DataFrame:
    """Return the latest typed row per project ID, deduplicating on raw values before parsing."""
    latest = max_row_per_key(
        filter_trackable_projects(raw_df), ["oper_num"], [LOAD_TIMESTAMP_COLUMN]
    )
    typed = cast_projects(latest, countries)
    amount_columns = ("amount_approved_usd", "local_counterpart_usd")
    return (
        with_computed_columns(typed, year=parse_four_digit_year(col("approval_year")))
        .withColumns({name: finite_or_null(col(name)) for name in amount_columns})
        .select(["year" if name == "approval_year" else name for name in typed.columns])
    )


def annual_readings(raw: RawRows, countries: CountryLookup) -> DataFrame:
    """Return staged readings with a finite value and a numeric year, including revisions."""
    year = trim_unicode_spaces("year")
    return (
        stage_indicators(raw, countries)
        .filter(is_finite("value") & matches(year, YEAR))
        .withColumn("year", year.try_cast("int"))
    )


def read_annual_readings(
    spark: SparkSession,
    source: Source,
    indicators: Sequence[IndicatorSourceRules] = INDICATORS,
) -> DataFrame:
    """Read the source's indicator tables and return their :func:`annual_readings`."""
    raw = read_indicators(spark, source, indicators)
    return annual_readings(raw, CountryLookup.read(spark, source))


def latest_reading_agg(condition: Column | None = None) -> Column:
    """Build an aggregate that selects the latest reading, optionally filtered by ``condition``.

    Takes the latest load timestamp, breaking ties by latest record date, then highest value.
    """
    reading = struct("loaded_at", "record_date", "value")
    return F.max(reading if condition is None else when(condition, reading))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading and the reading count per indicator, country and year."""
    return (
        readings.groupBy(*READING_KEY)
        .agg(latest_reading_agg().alias("newest"), count("*").alias("observations"))
        .select(*READING_KEY, "newest.value", "newest.loaded_at", "observations")
    )


def read_latest_readings(
    spark: SparkSession, source: Source, indicators: Sequence[IndicatorSourceRules]
) -> DataFrame:
    """Read only the requested indicators, deduplicated as in :func:`get_latest_readings`."""
    if (prepared := read_prepared(spark, source, LATEST_INDICATORS)) is not None:
        return prepared.filter(
            col("indicator").isin([rules.indicator for rules in indicators])
        )
    return get_latest_readings(read_annual_readings(spark, source, indicators))


def current_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate repeated loads of the project register to one current, typed row per project.

    Keeps the most recently loaded staged row with a finite cost for each ID, breaking timestamp
    ties by the highest raw values. ``year`` is the numeric approval year, or null.
    """
    if (prepared := read_prepared(spark, source, CURRENT_PROJECTS)) is not None:
        return prepared
    return get_latest_projects(
        read_table(spark, source, PROJECTS.table), CountryLookup.read(spark, source)
    )


def latest_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest value of both indicators per country and year, in long format.

    Zero and negative values are kept. ``observations`` is the reading count before deduplication.
    """
    return read_latest_readings(spark, source, INDICATORS)
