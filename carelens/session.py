"""Building a SparkSession with the settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "carelens",
    shuffle_partitions: int | None = None,
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    On a cluster leave ``master`` unset so the launcher decides. Adaptive
    execution coalesces shuffle partitions towards ``partition_bytes`` and
    splits skewed join partitions; ``shuffle_partitions`` sets the starting
    count (size it so the largest shuffle gives about ``partition_bytes`` per
    partition), and file splits use the same size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
