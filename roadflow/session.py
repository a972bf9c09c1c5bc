"""Spark session configuration."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "roadflow", web_ui: bool = False) -> SparkSession:
    """Build a session for the CLI. Master, memory and partition settings come from spark-submit.

    Results are independent of the session time zone; UTC is set only for consistent display.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", web_ui)
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from the size of the source tables, with at least one per core.

    Uses plan statistics, so no data is scanned. Falls back to ``spark.sql.shuffle.partitions``
    when the size is unknown, e.g. for JDBC sources.
    """
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if total_bytes >= sql_conf.defaultSizeInBytes():
        return sql_conf.numShufflePartitions()
    return max(
        math.ceil(total_bytes / bytes_per_partition),
        spark.sparkContext.defaultParallelism,
    )
