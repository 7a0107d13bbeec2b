"""SparkSession factory with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from macrofolio.settings import SHUFFLE_PARTITIONS, is_local_mode

# Performance settings only: results are the same in any time zone and with ANSI mode on or off.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use JVM case mappings to avoid about ten seconds of ICU table initialization per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_or_create_session(
    app_name: str = "macrofolio", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to ``spark-submit``.

    In local mode, the number of shuffle partitions defaults to the number of cores if unset.
    """
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
