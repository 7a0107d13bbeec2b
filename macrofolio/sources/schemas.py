"""Schema definitions for all input tables.

All raw table columns are strings except the load timestamp. Types are never inferred from dirty
data; the staging layer casts the columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_TIMESTAMP_COLUMN = "_airbyte_extracted_at"


@dataclass(frozen=True)
class Table:
    """The name and declared schema of an input table."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def essential(self) -> list[str]:
        """The columns required for the table to be usable."""
        return self.schema.names


@dataclass(frozen=True)
class RawTable(Table):
    """A raw source table, with its column names for the fields common to all sources."""

    code_column: str
    name_column: str
    period_column: str
    value_column: str
    id_column: str | None = None

    @property
    def essential(self) -> list[str]:
        """The columns required for a row to be included in a mart."""
        return [self.code_column, self.period_column, self.value_column]

    @property
    def text_columns(self) -> list[str]:
        """All columns except the load timestamp, in schema order."""
        return [name for name in self.schema.names if name != LOAD_TIMESTAMP_COLUMN]


def _texts(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _raw_schema(*names: str) -> StructType:
    return StructType(
        [*_texts(*names), StructField(LOAD_TIMESTAMP_COLUMN, TimestampNTZType())]
    )


def _feed_schema(id_column: str, *names: str) -> StructType:
    emitted_at = StructField("emitted_at", TimestampNTZType())
    return StructType([StructField(id_column, LongType()), *_texts(*names), emitted_at])


RAW_PROJECTS = RawTable(
    "raw_projects",
    _raw_schema(
        "oper_num",
        "oper_nm",
        "apprvl_dt",
        "sign_dt",
        "cntry_cd",
        "cntry_nm",
        "publc_sts_nm",
        "sector_nm",
        "subsector_nm",
        "opertyp_nm",
        "orig_apprvd_useq_amnt",
        "totl_cost_orig",
        "loc_cntrprt",
        "envmntl_clssfctn_cd",
        "sts_cd",
    ),
    code_column="cntry_cd",
    name_column="cntry_nm",
    period_column="apprvl_dt",
    value_column="totl_cost_orig",
    id_column="oper_num",
)
RAW_CPI = RawTable(
    "raw_cpi",
    _raw_schema("country_name", "iso", "period", "date", "value"),
    code_column="iso",
    name_column="country_name",
    period_column="period",
    value_column="value",
)
RAW_UNEMPLOYMENT = RawTable(
    "raw_unemployment",
    _raw_schema("country", "isoalpha3", "period", "date", "value"),
    code_column="isoalpha3",
    name_column="country",
    period_column="period",
    value_column="value",
)
RAW_TABLES = (RAW_PROJECTS, RAW_CPI, RAW_UNEMPLOYMENT)

COUNTRY_MAPPING = Table(
    "country_mapping", StructType(_texts("bid_code", "iso3_code", "country_name"))
)
PROJECT_DOCUMENTS = Table("project_documents", _feed_schema("record_id", "body"))
INDICATOR_LINES = Table("indicator_lines", _feed_schema("line_id", "dataset", "line"))

INPUTS = {
    table.name: table
    for table in (*RAW_TABLES, COUNTRY_MAPPING, PROJECT_DOCUMENTS, INDICATOR_LINES)
}
