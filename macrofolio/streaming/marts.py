"""Streaming jobs that update derived tables as new rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import LATEST_INDICATORS, READING_KEY
from macrofolio.models.marts import (
    COUNTRY_YEAR,
    FACT_SCHEMA,
    INDICATOR_FACTS,
    build_fact_inputs,
    build_facts_from_inputs,
    aggregate_project_totals,
)
from macrofolio.models.staging import stage_projects
from macrofolio.plans.merges import get_latest_released_observations
from macrofolio.sources.lines import unreadable_lines
from macrofolio.sources.readers import Source
from macrofolio.sources.schemas import INDICATOR_LINES, RAW_PROJECTS
from macrofolio.sources.scratch import cached
from macrofolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
    get_affected_buckets,
)
from macrofolio.streaming.staging import indicator_streams

UNREADABLE_LINES = "unreadable_indicator_lines"
FACT_INPUTS = "fact_inputs"
PROJECT_TOTALS = "project_totals"


def stream_latest_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest value per indicator, country and year from the indicator feed.

    Records are ordered by extraction time rather than arrival time, so late data never overwrites
    a newer value. Malformed lines are quarantined in a separate table.
    """
    job = StreamJob("latest_indicators", spark, source, output, pace)
    lines_df = job.read(INDICATOR_LINES)
    latest_df = get_latest_released_observations(
        lines_df, CountryLookup.read(spark, source)
    )
    malformed_df = deduplicate_stream(unreadable_lines(lines_df), "line_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("indicator").isNotNull()
        with cached(batch_df):
            job.merge(
                LATEST_INDICATORS, batch_df.filter(is_valid), READING_KEY, batch_id
            )
            job.warehouse.append(UNREADABLE_LINES, batch_df.filter(~is_valid), batch_id)

    job.run(
        latest_df.unionByName(malformed_df, allowMissingColumns=True),
        {LATEST_INDICATORS: latest_df.schema, UNREADABLE_LINES: malformed_df.schema},
        process_batch,
        mode="update",
    )
    return job.warehouse.read(LATEST_INDICATORS)


def stream_fact_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    database: str | None = None,
) -> DataFrame:
    """Incrementally update the fact table as CPI and unemployment rows arrive in any order.

    A stream-stream join cannot retract an unmatched row when its match arrives later. Instead,
    staged rows are stored in a table bucketed by country and year, and each micro-batch reads and
    rebuilds only the affected buckets. If ``database`` is set, the fact table is published there
    as a view.
    """
    job = StreamJob("fact_indicators", spark, source, output, pace)
    warehouse = job.warehouse
    bucket_expr = job.bucket(COUNTRY_YEAR)
    staged_df = build_fact_inputs(
        indicator_streams(job), CountryLookup.read(spark, source)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            affected_buckets = get_affected_buckets(batch_df, bucket_expr)
            inputs_df = warehouse.read(FACT_INPUTS, affected_buckets).unionByName(
                batch_df
            )
            warehouse.replace_partitions(
                FACT_INPUTS, inputs_df, bucket_expr, affected_buckets, batch_id
            )
        facts_df = build_facts_from_inputs(
            warehouse.read(FACT_INPUTS, affected_buckets)
        )
        warehouse.replace_partitions(
            INDICATOR_FACTS, facts_df, bucket_expr, affected_buckets, batch_id
        )
        warehouse.publish(INDICATOR_FACTS, database)

    job.run(
        staged_df,
        {FACT_INPUTS: staged_df.schema, INDICATOR_FACTS: FACT_SCHEMA},
        process_batch,
    )
    return warehouse.read(INDICATOR_FACTS)


def stream_project_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the totals per country and approval year as project rows arrive.

    The result always matches ``project_totals`` over all rows processed so far. Each micro-batch
    overwrites the full table.
    """
    job = StreamJob("project_totals", spark, source, output, pace)
    totals_df = aggregate_project_totals(
        stage_projects(job.read(RAW_PROJECTS), CountryLookup.read(spark, source))
    )
    return job.keep_snapshot(PROJECT_TOTALS, totals_df)
