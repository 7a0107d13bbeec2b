"""Validation and parsing rules for each raw table.

Staging, reject reports and streaming jobs all share these rules, which keeps them consistent.
The rules are column expressions over the raw table.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    regexp_extract,
    regexp_replace,
    when,
)

from macrofolio.functions import dates
from macrofolio.functions.numbers import (
    cast_validated_number,
    replace_commas_with_dots,
    is_number,
    parse_number,
    remove_spaces,
)
from macrofolio.functions.text import (
    PLACEHOLDERS,
    matches,
    normalize,
    normalizes_to,
    trim_unicode_spaces,
)
from macrofolio.models.countries import BANK_CODE, EITHER_CODE
from macrofolio.sources.schemas import RAW_CPI, RAW_PROJECTS, RAW_UNEMPLOYMENT, RawTable

# Header values that appear in the raw tables when a header line is ingested as data.
PROJECT_CODE_HEADERS = ("CNTRY_CD",)
PRICE_CODE_HEADERS = ("COUNTRY_CODE", "ISO")
PRICE_NAME_HEADERS = ("COUNTRY_NAME", "VALOR", "NOMBRE_PAIS")

ColumnParser = Callable[[Column], Column]


class SourceRules(ABC):
    """Base rules for all three sources: a country code, a numeric value and row-level checks."""

    table: RawTable
    model: str
    """The name of the staging table."""
    match_on: Sequence[str]
    """The country mapping columns that the source's codes are matched against."""

    @cached_property
    def code(self) -> Column:
        """The normalized country code."""
        return normalize(self.table.code_column)

    @cached_property
    def own_name(self) -> Column:
        """The fallback country name, used when the code matches no member."""
        return col(self.table.name_column)

    def prepare_value(self, text: Column) -> Column:
        """Normalize a cost or indicator string for numeric parsing."""
        return replace_commas_with_dots(text)

    @property
    def number_readers(self) -> dict[str, ColumnParser]:
        """Parsers for the numeric columns, keyed by column name."""
        return {
            self.table.value_column: lambda text: parse_number(self.prepare_value(text))
        }

    @property
    @abstractmethod
    def date_readers(self) -> dict[str, ColumnParser]:
        """Parsers for the date columns, keyed by column name."""

    @cached_property
    def value_text(self) -> Column:
        """The cost or indicator string, normalized for numeric parsing."""
        return self.prepare_value(col(self.table.value_column))

    @cached_property
    def value(self) -> Column:
        """The numeric value. Only valid for rows that pass the ``value`` check."""
        return cast_validated_number(self.value_text)

    @property
    @abstractmethod
    def tests(self) -> dict[str, Column]:
        """The checks a row must pass to be staged, keyed by name. Null counts as a failure."""

    def passes(self, *check_names: str) -> Column:
        """Return whether a row passes the named checks, or all checks if none are given."""
        return reduce(
            operator.and_, (self.tests[name] for name in check_names or self.tests)
        )

    @cached_property
    def reject_reason(self) -> Column:
        """The name of the first failed check, or null if the row is valid."""
        failures = [
            when(check, None).otherwise(name) for name, check in self.tests.items()
        ]
        return coalesce(*failures)


class ProjectRules(SourceRules):
    """Rules for the project register."""

    table = RAW_PROJECTS
    model = "stg_projects"
    match_on = BANK_CODE

    @property
    def number_readers(self) -> dict[str, ColumnParser]:
        """Parsers for the amount columns. Only the total cost accepts a decimal comma."""
        amount_parsers = {
            "orig_apprvd_useq_amnt": parse_number,
            "loc_cntrprt": parse_number,
        }
        return amount_parsers | super().number_readers

    @property
    def date_readers(self) -> dict[str, ColumnParser]:
        """Year-first parsers. Month-first dates parse to null but still yield an approval year."""
        return {"apprvl_dt": dates.parse_year_first, "sign_dt": dates.parse_year_first}

    @cached_property
    def tests(self) -> dict[str, Column]:
        return {
            "code": ~self.code.isin(*PLACEHOLDERS, *PROJECT_CODE_HEADERS),
            "value": is_number(self.value_text),
        }

    @cached_property
    def parsed(self) -> dict[str, Column]:
        """The parsed amounts and dates, keyed by raw column name."""
        parsers = self.number_readers | self.date_readers
        return {name: parse(col(name)) for name, parse in parsers.items()}

    def approval_year(self, approval_date: Column) -> Column:
        """Extract the approval year as an unvalidated string.

        For ``2020/01/15`` this returns the day, and a slash-separated date keeps any time suffix.
        """
        text = col("apprvl_dt")
        parsed_year = F.year(approval_date).cast("string")
        return when(text.contains("/"), dates.extract_slash_date_year(text)).otherwise(
            parsed_year
        )


class IndicatorSourceRules(SourceRules):
    """Base rules for both indicator sources, which derive the year from the period or the date."""

    indicator: str
    """The short name of the series, which is also its dataset name in the feed."""
    measure: str
    """The name of the staged value column."""

    @abstractmethod
    def year_in_label(self, period: Column) -> Column:
        """Extract the year from a period label that is not a plain year."""

    @abstractmethod
    def accepts_year(self, year: Column) -> Column:
        """Apply the ``year`` check to the extracted year string."""

    @abstractmethod
    def parse_slash_date(self, text: Column) -> Column:
        """Parse a slash-separated date."""

    def parse_date(self, text: Column) -> Column:
        """Parse a date as month-first if it contains a slash, otherwise as year-first."""
        year_first = dates.parse_year_first(text)
        return when(text.contains("/"), self.parse_slash_date(text)).otherwise(
            year_first
        )

    @property
    def date_readers(self) -> dict[str, ColumnParser]:
        return {"date": self.parse_date}

    @cached_property
    def has_slash_date(self) -> Column:
        """Whether the date contains a slash and is therefore treated as month-first."""
        return col("date").contains("/")

    @cached_property
    def year(self) -> Column:
        """The year string, from a plain-year period, a slash date or the period label, in order."""
        period = col("period")
        return (
            when(matches(period, dates.YEAR), period)
            .when(self.has_slash_date, dates.extract_slash_date_year(col("date")))
            .otherwise(self.year_in_label(period))
        )

    @cached_property
    def record_date(self) -> Column:
        """The period end date, or null if it cannot be parsed."""
        return self.parse_date(col("date"))

    @cached_property
    def stops_strict_staging(self) -> Column:
        """Whether the row's date fails validation in strict mode."""
        return col("date").isNotNull() & self.record_date.isNull()


class PriceRules(IndicatorSourceRules):
    """Rules for the consumer price index. Monthly and quarterly rows fail the year check."""

    table = RAW_CPI
    model = "stg_cpi"
    match_on = EITHER_CODE
    indicator = "cpi"
    measure = "cpi_value"

    def year_in_label(self, period: Column) -> Column:
        return regexp_replace(period, "[^0-9]", "")

    def accepts_year(self, year: Column) -> Column:
        return length(year) == 4

    def parse_slash_date(self, text: Column) -> Column:
        return dates.parse_month_first_12h(text)

    @cached_property
    def tests(self) -> dict[str, Column]:
        return {
            "code": ~self.code.isin(*PLACEHOLDERS, *PRICE_CODE_HEADERS),
            "name": ~normalizes_to(self.own_name, PRICE_NAME_HEADERS),
            "value": is_number(self.value_text),
            "year": self.accepts_year(self.year),
        }


class UnemploymentRules(IndicatorSourceRules):
    """Rules for the unemployment rate. Monthly and quarterly rows are assigned to their year."""

    table = RAW_UNEMPLOYMENT
    model = "stg_unemployment"
    match_on = EITHER_CODE
    indicator = "unemployment"
    measure = "unemployment_rate"

    def year_in_label(self, period: Column) -> Column:
        return regexp_extract(period, dates.YEAR, 0)

    def accepts_year(self, year: Column) -> Column:
        return matches(year, r"\p{Zs}*+[0-9+-][0-9]{3}\p{Zs}*+")

    def parse_slash_date(self, text: Column) -> Column:
        return dates.parse_month_first_24h(text)

    def prepare_value(self, text: Column) -> Column:
        return remove_spaces(replace_commas_with_dots(text))

    @cached_property
    def own_name(self) -> Column:
        return trim_unicode_spaces(self.table.name_column)

    @cached_property
    def stops_strict_staging(self) -> Column:
        return self.has_slash_date & self.record_date.isNull()

    @cached_property
    def tests(self) -> dict[str, Column]:
        return {
            "code": self.code != "",
            "name": col(self.table.name_column).isNotNull(),
            "value": is_number(self.value_text),
            "year": self.accepts_year(self.year),
        }


PROJECTS = ProjectRules()
CPI = PriceRules()
UNEMPLOYMENT = UnemploymentRules()
INDICATORS = (CPI, UNEMPLOYMENT)
SOURCES = (PROJECTS, CPI, UNEMPLOYMENT)
