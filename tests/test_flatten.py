"""Tests that join order limits shuffle size when flattening a star schema."""

from starloom.plans.facts import flatten_star
from starloom.retail.model import CUSTOMER, GEOGRAPHY, PRODUCT, SALES, SALES_STAR
from tests.support import get_physical_plan, collect_sorted_rows, settings, table


def test_shuffle_joins_run_before_broadcast_join_widens_fact_rows(spark):
    large_df = spark.range(50_000)
    small_df = spark.range(3)
    schema = ", ".join(
        f"{SALES_STAR.link(role).foreign_key} long"
        for role in ("product", "customer", "geography")
    )
    star = {
        SALES: table(spark, schema, [(1, 2, 1), (None, -1, 7)]),
        PRODUCT.table: large_df.selectExpr(
            f"id AS {PRODUCT.key}", "'p' || id AS nombre", "'k' || id AS categoria"
        ),
        CUSTOMER.table: large_df.selectExpr(
            f"id AS {CUSTOMER.key}", "'s' || id AS segmento"
        ),
        GEOGRAPHY.table: small_df.selectExpr(
            f"id AS {GEOGRAPHY.key}", "'c' || id AS ciudad", "'l' || id AS pais"
        ),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        flattened_df = flatten_star(
            SALES_STAR, star, ["product_name", "category", "segment", "city", "country"]
        )
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(flattened_df).partition("Exchange hashpartitioning")[0]
        )
        assert collect_sorted_rows(flattened_df) == [
            (None,) * 5,
            ("p1", "k1", "s2", "c1", "l1"),
        ]
