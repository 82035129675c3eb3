"""Tests for frequent pairs, itemsets and PageRank against brute-force results, with and without bulk baskets."""

import itertools
import random
from collections import Counter

import pytest

from starloom.operators.baskets import Baskets
from starloom.operators.centrality import compute_pagerank
from tests.support import assert_same_rows, collect_sorted_rows, table

RNG = random.Random(5)
ORDERS = [
    *(set(RNG.choices(range(12), k=RNG.randrange(1, 6))) for _ in range(120)),
    *({50, 51, 52, 53, *RNG.sample(range(45), RNG.randrange(8, 20))} for _ in range(6)),
    set(range(60, 90)),
    *[{3, 61, 91, 92}] * 60,
    {99},
    {99},
    {98},
]


@pytest.fixture(
    scope="module", params=[("spark", 64), ("as_if_large", 8)], ids=["small", "bulk"]
)
def baskets(request):
    session = request.getfixturevalue(request.param[0])
    limit = request.param[1]
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(ORDERS)
        for item in items
    ]
    result = Baskets(
        table(
            session,
            "basket string, item long",
            [*rows, *rows[:50], (None, 1), ("lost", None)],
        ),
        limit,
    )
    assert result.count == len(ORDERS) and result.has_bulk == (limit == 8)
    return result


def count_itemset_support(size):
    return Counter(
        itemset
        for items in ORDERS
        for itemset in itertools.combinations(sorted(items), size)
    )


@pytest.mark.parametrize("minimum", [1, 2, 5])
def test_frequent_pairs_match_reference(baskets, minimum):
    item_support = count_itemset_support(1)
    expected = [
        (a, b, count, item_support[a,], item_support[b,])
        for (a, b), count in count_itemset_support(2).items()
        if count >= minimum
    ]
    actual = collect_sorted_rows(
        baskets.frequent_pairs(minimum),
        "item_1",
        "item_2",
        "baskets",
        "baskets_1",
        "baskets_2",
    )
    assert actual == sorted(expected)


def test_frequent_itemsets_match_reference(baskets):
    expected = [
        (list(items), count)
        for size in (2, 3, 4)
        for items, count in count_itemset_support(size).items()
        if count >= 3
    ]
    assert collect_sorted_rows(baskets.frequent_itemsets(3, 4)) == sorted(expected)


def test_pagerank_matches_reference(baskets):
    items = sorted(set().union(*ORDERS))
    weights = {item: {} for item in items}
    for (a, b), count in count_itemset_support(2).items():
        weights[a][b] = weights[b][a] = count
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(7):
        dangling_mass = sum(scores[item] for item in items if not weights[item])
        inflow = {
            v: sum(
                scores[u] * w / sum(weights[u].values()) for u, w in weights[v].items()
            )
            for v in items
        }
        scores = {
            item: 0.15 / len(items) + 0.85 * (dangling_mass / len(items) + inflow[item])
            for item in items
        }
    assert_same_rows(
        compute_pagerank(baskets, 7).collect(),
        [(item, len(weights[item]), scores[item]) for item in items],
    )


def test_very_large_basket_is_not_expanded_into_pairs(spark):
    large_df = spark.range(200_000).selectExpr("'giant' AS basket", "id AS item")
    baskets = Baskets(
        large_df.union(
            table(spark, "basket string, item long", [("small", 5), ("small", 7)])
        )
    )
    assert collect_sorted_rows(
        baskets.frequent_pairs(2), "item_1", "item_2", "baskets"
    ) == [(5, 7, 2)]
    assert collect_sorted_rows(
        compute_pagerank(baskets, 1).select("neighbours").distinct()
    ) == [(199_999,)]


def test_many_disjoint_bulk_baskets_produce_no_candidate_pairs(spark):
    baskets = Baskets(
        spark.range(257 * 500).selectExpr("id div 500 AS basket", "id AS item")
    )
    assert baskets.bulk_count == 257
    assert (
        baskets.small_basket_pairs().isEmpty() and baskets.candidate_pairs(2).isEmpty()
    )


def test_infrequent_pairs_outside_bulk_basket_are_pruned(spark):
    ring = [
        (str(basket_id), (basket_id + offset) % 50)
        for basket_id in range(50)
        for offset in (0, 1)
    ]
    rows = [
        *ring,
        ("rare", 7),
        ("rare", 99),
        *(("bulk", item) for item in (0, 1, *range(100, 120))),
    ]
    baskets = Baskets(table(spark, "basket string, item long", rows), small_basket=8)
    assert baskets.small_basket_pairs(2).count() == 50
    assert collect_sorted_rows(baskets.candidate_pairs(2), "item_1", "item_2") == [
        (0, 1)
    ]
