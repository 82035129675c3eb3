"""Iterative message passing over a static graph, without reshuffling the edges on each iteration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sizing import get_broadcast_threshold, get_shuffle_partitions
from starloom.sources.scratch import materialize_counted

# Approximate maximum number of edges per edge partition ("lane"), each of which is streamed by one task.
LANE_SIZE = 2**24
_LANES_PER_CORE = 2
_VALUE_ROW_BYTES = 24

PropagateFn = Callable[[DataFrame], DataFrame]


@contextmanager
def flow_along(
    edges_df: DataFrame, max_nodes: int, lane_size: int = LANE_SIZE
) -> Iterator[PropagateFn]:
    """Yield a function that propagates ``(node, value)`` along weighted edges ``(node, target, share)`` and sums by target.

    ``max_nodes`` is an upper bound on the number of value rows, based on an actual count. If they fit the broadcast
    threshold, the values are broadcast. Otherwise the edges are partitioned and sorted once, and only the values are
    shuffled. The edges stay cached for the ``with`` block; lost partitions are recomputed from the materialized copy.

    Edges use 2D partitioning, with ``grid_size`` source buckets by ``grid_size`` target buckets. Each iteration
    therefore shuffles at most ``grid_size`` values and ``grid_size`` partial sums per node, and a high-degree node is
    spread across that many tasks.
    """
    spark, (edges_df, edge_count) = edges_df.sparkSession, materialize_counted(edges_df)
    if max_nodes * _VALUE_ROW_BYTES <= get_broadcast_threshold(spark):
        yield lambda values_df: _aggregate_messages(
            edges_df.join(F.broadcast(values_df), "node")
        )
        return

    grid_size = math.ceil(
        math.sqrt(
            max(
                _LANES_PER_CORE * spark.sparkContext.defaultParallelism,
                edge_count / lane_size,
            )
        )
    )
    partition_id = F.pmod(F.xxhash64("node"), grid_size) * grid_size + F.pmod(
        F.xxhash64(F.lit(1), "target"), grid_size
    )
    edges_df = edges_df.withColumn("lane", partition_id.cast("int"))
    partitioned_edges_df = (
        edges_df.repartitionById(grid_size**2, "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    routing_df = (
        partitioned_edges_df.select("node", "lane")
        .distinct()
        .repartition(get_shuffle_partitions(spark), "node")
        .sortWithinPartitions("node")
        .persist()
    )

    def propagate(values_df: DataFrame) -> DataFrame:
        routed_values_df = routing_df.join(
            values_df.hint("merge"), "node"
        ).repartitionById(grid_size**2, "lane")
        return _aggregate_messages(
            partitioned_edges_df.join(routed_values_df.hint("merge"), ["node", "lane"])
        )

    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        partitioned_edges_df.count()
        routing_df.count()
        yield propagate
    finally:
        routing_df.unpersist()
        partitioned_edges_df.unpersist()


def _aggregate_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy(F.col("target").alias("node")).agg(
        F.expr("sum(value * share) AS value")
    )
