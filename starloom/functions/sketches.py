"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
_LOG2_REGISTERS = 15
# About the square root of the number of input splits in 100 TB.
_MERGE_SALT_BUCKETS = 1000


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _LOG2_REGISTERS)


def sketch_merge_salt() -> Column:
    """Return a salt column to add to the grouping keys of a two-stage sketch aggregation.

    Each input split produces a sketch, so a single-stage aggregation would merge them all in one task.
    """
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("_lane")
