"""Suggested fixes for project rows that staging drops, partially parses or cannot map."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    max_by,
    pandas_udf,
    sequence,
    struct,
    when,
)

from macrofolio.functions.dates import parse_year_last
from macrofolio.functions.numbers import parse_grouped_amount
from macrofolio.functions.text import normalize_name, normalize
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import current_projects
from macrofolio.models.rules import PROJECTS
from macrofolio.models.staging import load_staged_projects
from macrofolio.operators.frames import with_computed_columns
from macrofolio.sources.readers import Source, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN

PROJECT_LABELS = ("status", "sector", "subsector", "operation_type")


def _normalize_name(column_name: str) -> Column:
    """Strip accents, trim and normalize case. Uses a UDF as Spark lacks Unicode decomposition."""

    def strip_accents(text: str) -> str:
        if text.isascii():
            return text
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    @pandas_udf("string")
    def strip_accents_udf(names: pd.Series) -> pd.Series:
        return names.map(strip_accents, na_action="ignore")

    return normalize(strip_accents_udf(column_name))


def suggest_members(
    projects: DataFrame, countries: CountryLookup, max_distance: int
) -> DataFrame:
    """Match each unmapped code and name to the closest member within ``max_distance`` edits."""
    group_columns = ["country_code", "country_name", "row_count"]
    unmapped = (
        countries.flag_members(projects.dropna(subset="country_name"))
        .where(~col("is_member"))
        .groupBy("country_code", "country_name")
        .agg(count("*").alias("row_count"))
        .withColumn("name", _normalize_name("country_name"))
        .withColumn("length", F.length("name"))
    )
    # Use name length as a blocking key, since each edit changes the length by at most one.
    length = F.length("member_name")
    members = countries.dimension.select(
        col("country_code").alias("suggested_code"),
        _normalize_name("country_name").alias("member_name"),
    ).withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )
    candidate = when(col("distance") >= 0, struct("distance", "suggested_code"))
    return (
        unmapped.join(countries.shared(members), "length", "left")
        .withColumn("distance", levenshtein("name", "member_name", max_distance))
        .groupBy(group_columns)
        .agg(F.min(candidate).alias("best"))
        .select(*group_columns, "best.suggested_code", "best.distance")
    )


def find_canonical_spellings(projects: DataFrame) -> DataFrame:
    """Map each label to the most frequent spelling in its column with the same normalized form."""
    spellings = (
        projects.unpivot([], list(PROJECT_LABELS), "column_name", "label")
        .dropna(subset="label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("projects"))
        .withColumn("folded", normalize_name(_normalize_name("label")))
    )
    canonical_labels = spellings.groupBy("column_name", "folded").agg(
        max_by("label", struct("projects", "label")).alias("usual_label")
    )
    joined = spellings.join(canonical_labels, ["column_name", "folded"])
    return joined.select("column_name", "label", "projects", "usual_label")


def recover_grouped_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the costs like ``US$ 1.234.567,89`` for which staging drops a project row.

    There is one row per raw row whose cost can be recovered beyond doubt.
    """
    rejected = read_table(spark, source, PROJECTS.table).where(
        ~PROJECTS.passes("value")
    )
    return rejected.select(
        "oper_num",
        "totl_cost_orig",
        parse_grouped_amount(col("totl_cost_orig")).alias("recovered_cost_usd"),
        col(LOAD_TIMESTAMP_COLUMN).alias("loaded_at"),
    ).dropna(subset="recovered_cost_usd")


def match_country_names(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Suggest a member country for each unknown country code by fuzzy matching on its name.

    Case and accents are ignored. The suggestion is null if no member name is within a
    Levenshtein distance of ``max_distance``.
    """
    countries = CountryLookup.read(spark, source)
    return suggest_members(load_staged_projects(spark, source), countries, max_distance)


def recover_project_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Recover approval and signature dates in year-last formats, which staging cannot parse.

    Slash-separated dates are month-first and dot-separated dates are day-first. Returns one row
    per raw row and recovered date; invalid dates are dropped.
    """
    raw_dates = read_table(spark, source, PROJECTS.table).unpivot(
        ["oper_num", LOAD_TIMESTAMP_COLUMN],
        list(PROJECTS.date_readers),
        "column_name",
        "raw_text",
    )
    return (
        with_computed_columns(
            raw_dates, recovered_date=parse_year_last(col("raw_text"))
        )
        .dropna(subset="recovered_date")
        .withColumnRenamed(LOAD_TIMESTAMP_COLUMN, "loaded_at")
    )


def harmonize_project_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each status, sector, subsector and operation type to its canonical spelling.

    Reports compare labels exactly, so a missing accent splits a sector or hides an active project.
    Spellings are equivalent if they differ only in case, accents and whitespace.
    """
    return find_canonical_spellings(current_projects(spark, source))
