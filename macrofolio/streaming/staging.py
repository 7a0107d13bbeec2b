"""Streaming jobs that ingest and clean raw data into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import INDICATORS
from macrofolio.models.staging import (
    select_indicator,
    union_indicators,
    stage_indicators,
    stage_projects,
)
from macrofolio.sources.documents import (
    decode_documents,
    landed_projects,
    unreadable_documents,
)
from macrofolio.sources.readers import RawRows, Source
from macrofolio.sources.schemas import PROJECT_DOCUMENTS
from macrofolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)

STAGED_DOCUMENTS = "stg_project_documents"
UNREADABLE_DOCUMENTS = "unreadable_project_documents"


def indicator_streams(job: StreamJob) -> RawRows:
    """Read both raw indicator tables as streaming DataFrames."""
    return {rules.table: job.read(rules.table) for rules in INDICATORS}


def stream_land_and_stage_projects(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse incoming project documents and append the typed rows to the staging table.

    Records are deduplicated on ``record_id``, no matter how late they are redelivered. Unreadable
    documents are quarantined in a separate table.
    """
    job = StreamJob("land_and_stage_projects", spark, source, output, pace)
    countries = CountryLookup.read(spark, source)

    def split_by_table(decoded: DataFrame) -> dict[str, DataFrame]:
        return {
            STAGED_DOCUMENTS: stage_projects(
                landed_projects(decoded), countries, "record_id"
            ),
            UNREADABLE_DOCUMENTS: unreadable_documents(decoded),
        }

    documents = deduplicate_stream(job.read(PROJECT_DOCUMENTS), "record_id")
    job.append_all(decode_documents(documents), split_by_table)
    return job.warehouse.read(STAGED_DOCUMENTS)


def stream_stage_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``stg_cpi`` and ``stg_unemployment`` as raw rows arrive.

    Returns the union of both tables, with ``indicator`` as the first column.
    """
    job = StreamJob("stage_indicators", spark, source, output, pace)
    job.append_all(
        stage_indicators(indicator_streams(job), CountryLookup.read(spark, source)),
        lambda df: {rules.model: select_indicator(df, rules) for rules in INDICATORS},
    )
    return union_indicators(
        {rules: job.warehouse.read(rules.model) for rules in INDICATORS}
    )
