"""Streaming jobs that monitor raw source ingestion."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window

from macrofolio.models.rules import SOURCES
from macrofolio.operators.frames import union_all
from macrofolio.quality.audit import first_null_column
from macrofolio.sources.readers import Source
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN, RAW_PROJECTS, RAW_TABLES
from macrofolio.sources.scratch import cached
from macrofolio.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

DUPLICATE_IDS = "duplicate_ids"


def stream_audit_by_day(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain total, incomplete and rejected row counts per source and load date.

    A broken sync shows up as an outlier in the daily counts. Late rows are counted under the date
    of their load timestamp.
    """
    job = StreamJob("audit_by_day", spark, source, output, pace)
    audit_df = union_all(
        job.read(rules.table).select(
            lit(rules.table.name).alias("source"),
            col(LOAD_TIMESTAMP_COLUMN).cast("date").alias("load_day"),
            first_null_column(rules.table).alias("null_column"),
            rules.reject_reason.alias("reject_reason"),
        )
        for rules in SOURCES
    )
    daily_counts_df = audit_df.groupBy("source", "load_day").agg(
        count("*").alias("row_count"),
        count("null_column").alias("null_rows"),
        count("reject_reason").alias("rejected_rows"),
        (count("null_column") == 0).alias("passed"),
    )
    return job.keep_snapshot("audit_by_day", daily_counts_df)


def stream_duplicate_ids(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of project IDs that were loaded more than once.

    State never expires, so duplicates are detected no matter how far apart they arrive.
    """
    job = StreamJob("duplicate_ids", spark, source, output, pace)
    duplicates_df = (
        job.read(RAW_PROJECTS)
        .dropna(subset="oper_num")
        .groupBy("oper_num")
        .agg(
            count("*").alias("n_records"),
            F.min(LOAD_TIMESTAMP_COLUMN).alias("first_loaded_at"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias("last_loaded_at"),
        )
        .filter(col("n_records") > 1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            job.merge(DUPLICATE_IDS, batch_df, ["oper_num"], batch_id)

    job.run(
        duplicates_df,
        {DUPLICATE_IDS: duplicates_df.schema},
        process_batch,
        mode="update",
    )
    return job.warehouse.read(DUPLICATE_IDS)


def join_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Merge consecutive time windows into sessions, splitting where idle time exceeds ``gap``."""
    window_spec = Window.partitionBy("source").orderBy("started_at")
    idle_time = col("started_at") - lag("ended_at").over(window_spec)
    return (
        slots.withColumn("opens", idle_time > lit(gap))
        .withColumn("session", count_if("opens").over(window_spec))
        .groupBy("source", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("session")
    )


def stream_sync_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each source's load timestamps into syncs, and count the rows per sync.

    A session window would shuffle all rows of a source to one task. Instead, rows are
    pre-aggregated into tumbling windows of ``gap_minutes``, which cannot span two sessions. By
    default there are at most 48 windows per source per day, regardless of data volume. Each
    micro-batch merges the windows and writes the resulting sessions.
    """
    name = f"sync_sessions_{gap_minutes}_minutes"
    job = StreamJob(name, spark, source, output, pace)
    timestamps_df = union_all(
        job.read(table).select(lit(table.name).alias("source"), LOAD_TIMESTAMP_COLUMN)
        for table in RAW_TABLES
    )
    windows_df = timestamps_df.groupBy(
        "source", window(LOAD_TIMESTAMP_COLUMN, f"{gap_minutes} minutes")
    ).agg(
        F.min(LOAD_TIMESTAMP_COLUMN).alias("started_at"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias("ended_at"),
        count("*").alias("row_count"),
    )
    return job.keep_snapshot(
        name, windows_df, partial(join_slots, gap=timedelta(minutes=gap_minutes))
    )
