"""Reports on how distinct raw values are parsed. Values are grouped first, so each is parsed once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import SOURCES, ColumnParser, SourceRules
from macrofolio.operators.frames import union_all
from macrofolio.sources.readers import Source, read_table


def _parse_distinct_values(
    raw_df: DataFrame,
    rules: SourceRules,
    parsers: Mapping[str, ColumnParser],
    output_column: str,
) -> DataFrame:
    """Count the distinct values of the given columns and parse each with its column's parser."""
    column = col("column_name")
    text = col("raw_text")
    parsed_values: list[Column] = [
        when(column == name, parse(text)) for name, parse in parsers.items()
    ]
    return (
        raw_df.unpivot([], list(parsers), "column_name", "raw_text")
        .filter(text.isNotNull())
        .groupBy(column, text)
        .agg(count("*").alias("row_count"))
        .select(
            lit(rules.table.name).alias("source"),
            column,
            text,
            coalesce(*parsed_values).alias(output_column),
            "row_count",
        )
    )


def parse_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct amount or indicator string with the number that staging parses it to.

    A null ``number`` marks an unparseable value, and ``row_count`` shows how many rows it affects.
    Parsers differ by column: only the total cost and the indicator values accept a decimal comma.
    """
    return union_all(
        _parse_distinct_values(
            read_table(spark, source, rules.table),
            rules,
            rules.number_readers,
            "number",
        )
        for rules in SOURCES
    )


def parse_dates(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct date string with the timestamp that staging parses it to.

    A null ``parsed`` marks an unparseable value, and ``row_count`` shows how many rows it affects.
    Month-first dates are parsed only in the indicator tables, and only if they include a time.
    """
    return union_all(
        _parse_distinct_values(
            read_table(spark, source, rules.table), rules, rules.date_readers, "parsed"
        )
        for rules in SOURCES
    )


def harmonize_country_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List each source's raw country codes with the member countries that they resolve to.

    ``matched_on`` names the mapping column that matched, or is ``none``. Projects match on
    the bank's code only; indicators also match on the standard code.
    """
    countries = CountryLookup.read(spark, source)

    def resolve_codes(rules: SourceRules) -> DataFrame:
        table = rules.table
        code_counts = (
            read_table(spark, source, table).groupBy(table.code_column).count().dropna()
        )
        null_name = lit(None).cast("string")
        return countries.harmonize(
            code_counts, rules.code, null_name, rules.match_on
        ).select(
            lit(table.name).alias("source"),
            col(table.code_column).alias("raw_code"),
            "country_code",
            "country_name",
            "matched_on",
            col("count").alias("row_count"),
        )

    return union_all(map(resolve_codes, SOURCES))
