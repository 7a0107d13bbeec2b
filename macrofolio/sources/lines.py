"""Parse the indicator feed, which has one CSV record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from macrofolio.functions.text import matches
from macrofolio.operators.frames import with_computed_columns
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN, RAW_CPI, RAW_UNEMPLOYMENT

# Maps each dataset in the feed to its target raw table.
DATASETS = {"cpi": RAW_CPI, "unemployment": RAW_UNEMPLOYMENT}
FIELDS = ("name", "code", "period", "date", "value")

# Use an explicit grammar, since Spark's CSV parser silently repairs stray quotes and short records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def _is_record(line: Column) -> Column:
    return matches(line, ",".join([_FIELD_PATTERN] * len(FIELDS)))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``readable`` flag if absent: true for a known dataset and exactly five valid fields."""
    if "readable" in lines.columns:
        return lines
    is_readable = col("dataset").isin(*DATASETS) & _is_record(col("line"))
    return lines.withColumn("readable", coalesce(is_readable, lit(False)))


def landed_indicator(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse one dataset's valid lines into its raw table schema, keeping ``line_id``."""
    line = col("line")
    columns = DATASETS[dataset].text_columns
    valid_df = classify_lines(lines.filter(col("dataset") == dataset)).filter(
        "readable"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return with_computed_columns(valid_df, _fields=transform(fields, _unquote)).select(
        "line_id",
        *[get("_fields", index).alias(name) for index, name in enumerate(columns)],
        col("emitted_at").alias(LOAD_TIMESTAMP_COLUMN),
    )


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the original lines that have an unknown dataset or are not valid five-field CSV."""
    return classify_lines(lines).filter("NOT readable").drop("readable")
