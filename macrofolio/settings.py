"""Default values and Spark configuration options for tuning the library."""

from __future__ import annotations

from pyspark.sql import SparkSession

RUN_YEAR = 2026
"""Default reporting year. No model reads the system clock, so reruns are reproducible."""

TRAILING_YEARS = 10
"""Lookback for reports on "recent" years: the run year plus this many preceding years."""

RECENT_START_YEAR = RUN_YEAR - TRAILING_YEARS

ROWS_PER_TASK = "spark.macrofolio.rowsPerTask"
BROADCAST_BYTES = "spark.macrofolio.broadcastBytes"
CSV_LINE_BREAKS = "spark.macrofolio.csvLineBreaks"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a hot key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(16 * 1024 * 1024)))


def csv_line_breaks(spark: SparkSession) -> str:
    """Return whether multiline CSV values are allowed. If ``false``, large files are splittable."""
    return spark.conf.get(CSV_LINE_BREAKS, "true")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also caps the useful number of splits per key."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
