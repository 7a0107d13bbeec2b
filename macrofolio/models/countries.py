"""The member country dimension and lookups that resolve source country codes against it."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, struct

from macrofolio.functions.text import normalize, surrogate_key
from macrofolio.operators.frames import named_struct
from macrofolio.operators.joins import is_broadcastable
from macrofolio.sources.readers import Source, read_mapping
from macrofolio.sources.warehouse import Warehouse

BANK_CODE = ("bid_code",)
EITHER_CODE = ("bid_code", "iso3_code")


class CountryLookup:
    """Lookups against the country mapping, for both batch and streaming DataFrames.

    Uses a broadcast join when the mapping is small enough, and a shuffle join otherwise.
    """

    def __init__(self, mapping: DataFrame):
        self._small = is_broadcastable(mapping)
        # Coalesce a small mapping to one partition to deduplicate and group it without a shuffle.
        self._rows = mapping.coalesce(1) if self._small else mapping
        self._join_type = "left"

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> CountryLookup:
        """Create a lookup from the source's member country mapping."""
        return cls(read_mapping(spark, source))

    def exclusive(self) -> CountryLookup:
        """Return a copy whose :meth:`harmonize` uses an inner join, dropping unmatched rows."""
        inner_lookup = copy(self)
        inner_lookup._join_type = "inner"
        return inner_lookup

    @cached_property
    def mapping(self) -> DataFrame:
        """The deduplicated country mapping."""
        return self._rows.distinct()

    @cached_property
    def dimension(self) -> DataFrame:
        """One row per member: hashed key, standard code and name."""
        code = normalize("iso3_code")
        return self.mapping.select(
            surrogate_key(code).alias("country_key"),
            code.alias("country_code"),
            "country_name",
        )

    def harmonize(
        self, df: DataFrame, code: Column, name: Column, match_on: Sequence[str]
    ) -> DataFrame:
        """Add ``country_code``, ``country_name`` and ``matched_on`` for a normalized code.

        A code that matches one of a member's ``match_on`` columns resolves to that member's ISO3
        code and name. Unmatched rows fall back to ``code`` and ``name``. The join never duplicates
        rows, and only drops them on an :meth:`exclusive` lookup.
        """
        member = col("_member")
        resolved_columns = {
            "country_code": coalesce(member["iso3_code"], code),
            "country_name": coalesce(member["country_name"], name),
            "matched_on": coalesce(member["matched_on"], lit("none")),
        }
        code_aliases = self.shared(self._spellings(match_on))
        joined = df.join(code_aliases, code == col("_spelling"), self._join_type)
        return joined.withColumns(resolved_columns).drop("_spelling", "_member")

    def only_members(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``country_code`` belongs to a member country."""
        codes = self.shared(self.dimension.select("country_code"))
        return df.join(codes, "country_code", "left_semi")

    def flag_members(self, df: DataFrame) -> DataFrame:
        """Add an ``is_member`` flag based on ``country_code``."""
        codes = self.dimension.select(
            "country_code", lit(True).alias("is_member")
        ).distinct()
        return df.join(self.shared(codes), "country_code", "left").fillna(
            False, ["is_member"]
        )

    def name_members(self, df: DataFrame) -> DataFrame:
        """Filter to member countries and add their ``country_name``."""
        return df.join(self.shared(self.dimension.drop("country_key")), "country_code")

    def shared(self, lookup: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from the mapping, if the mapping is small."""
        return broadcast(lookup) if self._small else lookup

    def _spellings(self, match_on: Sequence[str]) -> DataFrame:
        """Return one row per code alias, so matching on either code needs a single hash join.

        If members share an alias, prefer the earlier ``match_on`` column, then the lower bank code.
        """
        code_aliases = [
            named_struct(
                _spelling=normalize(column),
                priority=lit(priority),
                matched_on=lit(column),
            )
            for priority, column in enumerate(match_on)
        ]
        member = struct(
            "priority", "bid_code", "iso3_code", "country_name", "matched_on"
        )
        return (
            self._rows.select("*", inline(array(*code_aliases)))
            .groupBy("_spelling")
            .agg(F.min(member).alias("_member"))
        )


def dim_countries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the country dimension, which shares its surrogate key with the fact table."""
    dimension = CountryLookup.read(spark, source).dimension
    return Warehouse(spark, output).write("dim_countries", dimension, database=database)
