"""Exact item co-occurrence counts for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so it is only done for small baskets. Larger ("bulk") baskets are
stored as one row per item and used to look up existing candidate pairs. Nothing is capped or sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.blocks import self_join_within_blocks
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ordering import add_row_numbers
from starloom.operators.sizing import get_shuffle_partitions
from starloom.sources.scratch import materialize, materialize_counted

# A basket of this size has 32,640 pairs, which is cheap for a single task.
SMALL_BASKET_THRESHOLD = 256
_PAIR_COLUMNS = ["item_1", "item_2"]
_BASKET_COUNT_COLUMNS = ["baskets_1", "baskets_2"]
_BULK_COUNT_COLUMNS = ["bulk_1", "bulk_2"]


class Baskets:
    """Distinct items per basket, built from ``(basket, item)`` rows. Rows containing a null are dropped.

    ``count`` is the total number of baskets and ``bulk_count`` the number of bulk baskets. ``items`` has one row per
    ``item``, with its basket count (``baskets``), its bulk basket count (``bulk``), and the number of other items in
    those bulk baskets, including repeats (``bulk_company``). ``bulk_members`` lists each bulk basket's items by
    ``bulk_no``, a 1-based index in ascending order of basket size.
    """

    def __init__(self, rows: DataFrame, small_basket: int = SMALL_BASKET_THRESHOLD):
        basket_items = materialize(rows.toDF("basket", "item").dropna().distinct())
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        is_bulk = F.col("size") > small_basket
        self.count, self.bulk_count = sizes.agg(
            F.count("*"), F.count_if(is_bulk)
        ).first()
        self.has_bulk: bool = self.bulk_count > 0
        if self.has_bulk:
            bulk_baskets = materialize(
                add_row_numbers(
                    sizes.where(is_bulk),
                    ["size", "basket"],
                    "bulk_no",
                    1,
                    self.bulk_count,
                )
            )
            basket_items = join_lookups(
                basket_items,
                Lookup(
                    bulk_baskets,
                    ["basket"],
                    {"bulk_no": "bulk_no", "bulk_size": "size"},
                ),
            )
        else:
            basket_items = basket_items.withColumns(
                dict.fromkeys(["bulk_no", "bulk_size"], F.lit(None).cast("long"))
            )
        self.items = materialize(
            basket_items.groupBy("item").agg(
                F.count("*").alias("baskets"),
                F.count("bulk_no").alias("bulk"),
                F.zeroifnull(F.sum(F.col("bulk_size") - 1)).alias("bulk_company"),
            )
        )
        self.bulk_members = basket_items.where(F.isnotnull("bulk_no")).select(
            "bulk_no", "item"
        )
        self._small_members = basket_items.where(F.isnull("bulk_no")).select(
            "basket", "item"
        )

    def small_basket_pairs(self, min_support: int = 1) -> DataFrame:
        """Return each small ``basket``'s item pairs, using only items that occur in at least ``min_support`` baskets.

        The lower item comes first, and both carry their basket and bulk basket counts. Identical baskets are
        deduplicated and counted in ``copies``.
        """
        first_items = (
            self._frequent(self._small_members, min_support)
            .groupBy("basket")
            .agg(
                F.sort_array(F.collect_list(F.struct("item", "baskets", "bulk"))).alias(
                    "items"
                )
            )
            .where(F.size("items") > 1)
            .groupBy("items")
            .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
            .repartition(get_shuffle_partitions(self.items.sparkSession), "basket")
            .select("*", F.posexplode("items").alias("place", "end_1"))
        )
        pairs = first_items.withColumn(
            "end_2", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
        )
        item_exprs = (
            f"end_{side}.{name} AS {name}_{side}"
            for name in ("item", "baskets", "bulk")
            for side in (1, 2)
        )
        return pairs.selectExpr("basket", "copies", *item_exprs)

    def in_bulk_baskets(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair and ``bulk_no`` that contains both items.

        Only the baskets of the item with fewer bulk baskets are probed.
        """
        sort_keys = _frequency_sort_key("item_1", "bulk_1"), _frequency_sort_key(
            "item_2", "bulk_2"
        )
        rarer_item = F.least(*sort_keys)["item"]
        other_item = F.greatest(*sort_keys)["item"]
        eligible_pairs = pairs.where("bulk_1 > 0 AND bulk_2 > 0")
        candidates = join_lookups(
            eligible_pairs, Lookup(self.bulk_members, {"item": rarer_item}, ["bulk_no"])
        )
        other_item_lookup = Lookup(
            self.bulk_members,
            {"item": other_item, "bulk_no": "bulk_no"},
            {"holds_both": F.lit(True)},
        )
        return (
            join_lookups(candidates, other_item_lookup)
            .where("holds_both")
            .drop("holds_both")
        )

    def candidate_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs that could reach ``min_support``, assuming maximum overlap between their bulk baskets.

        ``baskets`` is the number of small baskets that contain the pair.
        """
        group_cols = [*_PAIR_COLUMNS, *_BASKET_COUNT_COLUMNS, *_BULK_COUNT_COLUMNS]
        occurrences = self.small_basket_pairs(min_support).select(*group_cols, "copies")
        if self.bulk_count >= min_support:
            occurrences = occurrences.union(
                self._bulk_only_candidates(min_support).select(*group_cols, F.lit(0))
            )
        pair_counts = occurrences.groupBy(*group_cols).agg(
            F.sum("copies").alias("baskets")
        )
        return pair_counts.where(
            F.col("baskets") + F.least(*_BULK_COUNT_COLUMNS) >= min_support
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``(item_1, item_2)`` that co-occur in at least ``min_support`` baskets.

        ``baskets`` is the pair's support count; ``baskets_1`` and ``baskets_2`` are those of the individual items.
        """
        if not self.has_bulk:
            return self.candidate_pairs(min_support)
        candidates = materialize(self.candidate_pairs(min_support))
        bulk_occurrences = (
            self.in_bulk_baskets(candidates)
            .drop("bulk_no")
            .withColumn("baskets", F.lit(1))
        )
        grouped = candidates.unionByName(bulk_occurrences).groupBy(
            *candidates.drop("baskets").columns
        )
        return grouped.agg(F.sum("baskets").alias("baskets")).where(
            F.col("baskets") >= min_support
        )

    def frequent_itemsets(self, min_support: int, max_size: int) -> DataFrame:
        """Return ``(items, baskets)`` for itemsets of size 2 to ``max_size`` found in at least ``min_support`` baskets.

        Itemsets grow one item at a time by joining two frequent itemsets in the same basket that differ only in their
        last item. Items are ordered by ascending frequency, so a popular item is never a prefix with many extensions.
        """
        pairs = materialize(self.frequent_pairs(min_support))
        itemset_dfs = [pairs.select(F.array(*_PAIR_COLUMNS).alias("items"), "baskets")]
        occurrences = self._occurrences_of(pairs, min_support)
        for size in range(3, max_size + 1):
            item_cols = [f"item_{position}" for position in range(1, size + 1)]
            candidates = _extend_itemsets(materialize(occurrences), item_cols)
            counts = candidates.groupBy(*item_cols).agg(
                F.sum("copies").alias("baskets")
            )
            frequent, frequent_count = materialize_counted(
                counts.where(F.col("baskets") >= min_support)
            )
            itemset_dfs.append(
                frequent.select(F.sort_array(F.array(*item_cols)), "baskets")
            )
            if not frequent_count or size == max_size:
                break
            occurrences = (
                join_lookups(candidates, Lookup(frequent, item_cols, ["baskets"]))
                .dropna()
                .drop("baskets")
            )
        return reduce(DataFrame.union, itemset_dfs)

    def _frequent(self, members: DataFrame, min_support: int) -> DataFrame:
        """Filter to items in at least ``min_support`` baskets, adding their ``baskets`` and ``bulk`` counts."""
        members_with_counts = join_lookups(
            members, Lookup(self.items, ["item"], ["baskets", "bulk"])
        )
        return members_with_counts.where(F.col("baskets") >= min_support)

    def _bulk_only_candidates(self, min_support: int) -> DataFrame:
        """Return the pairs that could reach ``min_support`` from bulk baskets alone, using prefix filtering.

        Such a pair must share a basket outside each item's ``min_support - 1`` largest, so those are skipped. A single
        very large basket therefore yields no pairs, and neither does any number of disjoint ones.
        """
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("bulk_no"))
        )
        members = self._frequent(self.bulk_members, min_support).where(
            F.col("bulk") >= min_support
        )
        prefix_members = (
            members.withColumn("place", size_rank)
            .where(F.col("place") >= min_support)
            .drop("place")
        )
        return self_join_within_blocks(materialize(prefix_members), ["bulk_no"]).where(
            "item_1 < item_2"
        )

    def _occurrences_of(self, pairs: DataFrame, min_support: int) -> DataFrame:
        """Return one row per pair and basket, rarer item first. ``weight`` is the second item's basket count."""
        matched_pairs = join_lookups(
            self.small_basket_pairs(min_support),
            Lookup(pairs, _PAIR_COLUMNS, ["baskets"]),
        ).dropna()
        small_occurrences = matched_pairs.selectExpr(
            "'small ' || basket AS basket",
            "copies",
            *_PAIR_COLUMNS,
            *_BASKET_COUNT_COLUMNS,
        )
        bulk_occurrences = self.in_bulk_baskets(pairs).selectExpr(
            "'bulk ' || bulk_no", "1", *_PAIR_COLUMNS, *_BASKET_COUNT_COLUMNS
        )
        sort_keys = _frequency_sort_key("item_1", "baskets_1"), _frequency_sort_key(
            "item_2", "baskets_2"
        )
        return small_occurrences.union(bulk_occurrences).select(
            "basket",
            "copies",
            F.least(*sort_keys)["item"].alias("item_1"),
            F.greatest(*sort_keys)["item"].alias("item_2"),
            F.greatest(*sort_keys)["weight"].alias("weight"),
        )


def _frequency_sort_key(item_col: str, count_col: str) -> Column:
    return F.struct(F.col(count_col).alias("weight"), F.col(item_col).alias("item"))


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidate itemset occurrences over ``item_cols`` by self-joining those that are one item smaller."""
    *prefix_cols, last_col, new_col = item_cols
    return (
        self_join_within_blocks(
            occurrences.withColumnRenamed(last_col, "last"),
            ["basket", "copies", *prefix_cols],
        )
        .where(
            _frequency_sort_key("last_1", "weight_1")
            < _frequency_sort_key("last_2", "weight_2")
        )
        .selectExpr(
            "basket",
            "copies",
            *prefix_cols,
            f"last_1 AS {last_col}",
            f"last_2 AS {new_col}",
            "weight_2 AS weight",
        )
    )
