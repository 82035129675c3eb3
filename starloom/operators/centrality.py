"""PageRank over the item co-occurrence graph, with edges weighted by the number of shared baskets.

Small baskets are expanded into edges. A bulk basket becomes a virtual hub node: each of its items sends score to the
hub and receives what the others sent. This is equivalent to the basket's complete graph but costs one row per item.
Items have non-negative node IDs, and hubs have negative ones.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets
from starloom.operators.blocks import self_join_within_blocks
from starloom.operators.flows import flow_along
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 4


def compute_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(item, neighbours, score)`` for every item.

    Scores are initialized uniformly and sum to 1. The scores of isolated items are redistributed evenly.
    """
    grouped_pairs = baskets.small_basket_pairs().groupBy(
        "item_1", "item_2", "bulk_1", "bulk_2"
    )
    pairs = materialize(grouped_pairs.agg(F.sum("copies").alias("weight")))
    nodes = materialize(
        _compute_item_stats(baskets, pairs).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    item_count, isolated_count = nodes.agg(
        F.count("*"), F.count_if(F.col("neighbours") == 0)
    ).first()
    connected_nodes = nodes.where("neighbours > 0")
    max_nodes = item_count + baskets.bulk_count
    hub_members = join_lookups(
        baskets.bulk_members, Lookup(nodes, ["item"], ["node", "strength"])
    )

    # Every item gets the base score regardless of its edges. Isolated items get nothing else, so they need no rows.
    base_score = 1 / max(item_count, 1)
    scores = connected_nodes.select("node", F.lit(base_score).alias("value"))
    with (
        flow_along(
            _outgoing_shares(_to_directed_edges(pairs), connected_nodes, hub_members),
            max_nodes,
        ) as propagate,
        (
            flow_along(_incoming_shares(connected_nodes, hub_members), max_nodes)
            if baskets.has_bulk
            else nullcontext()
        ) as gather_from_hubs,
    ):
        for step in range(1, iterations + 1):
            base_score = (1 - damping + damping * isolated_count * base_score) / max(
                item_count, 1
            )
            contributions = (
                gather_from_hubs(propagate(scores))
                if gather_from_hubs
                else propagate(scores)
            )
            scores = contributions.withColumn(
                "value", base_score + damping * F.col("value")
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "node", "left").select(
        "item", "neighbours", F.nvl("value", F.lit(base_score)).alias("score")
    )


def _to_directed_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item_1, item_2, item_2, item_1) AS (item, neighbour)", "weight"
    )


def _outgoing_shares(
    edges: DataFrame, nodes: DataFrame, hub_members: DataFrame
) -> DataFrame:
    """Return the share of each item's score that is sent to each neighbour or hub.

    An item receives the full value of its hubs, so a negative self-loop cancels out its own contribution.
    """
    source_lookup = Lookup(nodes, ["item"], ["node", "strength"])
    target_lookup = Lookup(nodes, {"item": "neighbour"}, {"target": "node"})
    return (
        join_lookups(edges, source_lookup, target_lookup)
        .selectExpr("node", "target", "weight / strength AS share")
        .union(hub_members.selectExpr("node", "-bulk_no", "1 / strength"))
        .union(nodes.where("bulk > 0").selectExpr("node", "node", "-bulk / strength"))
    )


def _incoming_shares(nodes: DataFrame, hub_members: DataFrame) -> DataFrame:
    """Return unit-weight edges from each hub to its items, plus self-loops that preserve each item's received score."""
    hub_edges = hub_members.selectExpr("-bulk_no", "node")
    return (
        nodes.selectExpr("node", "node AS target")
        .union(hub_edges)
        .withColumn("share", F.lit(1.0))
    )


def _compute_item_stats(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return each item's ``bulk`` basket count, ``strength`` (weighted degree) and number of ``neighbours``."""
    partial_stats = baskets.items.selectExpr(
        "item", "bulk", "bulk_company AS strength", "0L AS neighbours"
    )
    partial_stats = partial_stats.union(
        _to_directed_edges(pairs).selectExpr("item", "0", "weight", "1")
    )
    if baskets.has_bulk:
        pairs_in_bulk = baskets.in_bulk_baskets(pairs).drop("bulk_no").distinct()
        double_count_corrections = _to_directed_edges(pairs_in_bulk).selectExpr(
            "item", "0", "0", "-1"
        )
        bulk_neighbours = _count_bulk_neighbours(baskets.bulk_members).selectExpr(
            "item", "0", "0", "neighbours"
        )
        partial_stats = partial_stats.union(double_count_corrections).union(
            bulk_neighbours
        )
    return partial_stats.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
    )


def _count_bulk_neighbours(members: DataFrame) -> DataFrame:
    """Count each item's distinct neighbours across bulk baskets.

    Items in the same set of bulk baskets have the same neighbours there, so the self-join runs on equivalence classes
    instead of items. A class is identified by two sums of 64-bit hashes of its baskets.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "bulk_no").cast("decimal(28, 0)"))
        for seed in (1, 2)
    )
    items = materialize(
        members.groupBy("item").agg(F.concat_ws(":", *hash_sums).alias("class"))
    )
    classes = materialize(
        items.groupBy("class").agg(
            F.min("item").alias("item"), F.count("*").alias("size")
        )
    )
    class_pairs = self_join_within_blocks(
        materialize(
            join_lookups(members, Lookup(classes, ["item"], ["size"])).dropna()
        ),
        ["bulk_no"],
    )
    counts = (
        class_pairs.drop("bulk_no")
        .distinct()
        .groupBy("item_1")
        .agg((F.sum("size_2") - 1).alias("neighbours"))
    )
    counts_by_class = materialize(
        classes.join(counts, F.col("item") == F.col("item_1"))
    )
    return join_lookups(items, Lookup(counts_by_class, ["class"], ["neighbours"]))
