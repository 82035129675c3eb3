"""Broadcast and partitioning heuristics based on Spark's size estimates, which do not trigger a job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SMALL_SPLIT_BYTES = 4 * 2**20
_ROW_BYTES = 256
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate: close for scans, usually too high after joins and aggregations."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def row_count_fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` rows of typical width fit the broadcast threshold, and therefore a single task."""
    return row_count * _ROW_BYTES <= get_broadcast_threshold(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before exploding its rows. Large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SMALL_SPLIT_BYTES
        else df
    )
