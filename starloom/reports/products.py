"""Product reports: sales rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import cents, cents_or_zero
from starloom.operators.baskets import Baskets
from starloom.operators.centrality import compute_pagerank
from starloom.operators.ordering import SortedRows
from starloom.plans.model import Tables
from starloom.reports.facts import get_sales_with_attributes
from starloom.retail.model import PRODUCT, SALES


def rank_top_products(star: Tables, top_n: int = 10) -> DataFrame:
    """Rank the top products per market and year. Spark applies the ``top_n`` limit in each task before the shuffle."""
    facts = get_sales_with_attributes(
        star, "id_producto", "monto_ventas", geography=["mercado"], order_date=["anio"]
    )
    totals = facts.groupBy("mercado", "anio", "id_producto").agg(
        F.sum(cents("monto_ventas")).alias("sales")
    )
    rank_window = Window.partitionBy("mercado", "anio").orderBy(
        F.desc("sales"), "id_producto"
    )
    top_products = totals.withColumn("rank_no", F.row_number().over(rank_window)).where(
        F.col("rank_no") <= top_n
    )
    return top_products.join(star[PRODUCT.table], "id_producto", "left").select(
        "mercado",
        "anio",
        F.col("rank_no").cast("long"),
        "id_producto",
        F.col("producto_ID").alias("producto_id"),
        "nombre",
        F.col("sales").cast("double").alias("total_sales"),
    )


def assign_abc_classes(star: Tables) -> DataFrame:
    """Rank products with positive sales and assign ABC classes.

    A product is A if higher-ranked products account for less than 80% of sales, B if less than 95%, and C otherwise.
    """
    totals = (
        get_sales_with_attributes(star, "id_producto")
        .groupBy("id_producto")
        .agg(F.sum(cents_or_zero("monto_ventas")).alias("sales"))
    )
    sorted_totals = SortedRows(
        totals.where("sales > 0"), [F.desc("sales"), "id_producto"]
    )
    ranked = sorted_totals.with_running_total("sales", "through", number="rank_no")
    grand_total = cents(F.lit(ranked.agg(F.sum("sales")).first()[0]))
    preceding_sales_x100 = cents(F.col("through") - F.col("sales")) * 100
    abc_class = (
        F.when(preceding_sales_x100 < grand_total * 80, "A")
        .when(preceding_sales_x100 < grand_total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "id_producto",
        F.col("sales").cast("double").alias("total_sales"),
        "rank_no",
        (F.col("through").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def build_order_baskets(star: Tables) -> Baskets:
    """Build a basket of distinct products for each order."""
    return Baskets(star[SALES].select("orden_ID", "id_producto"))


def find_product_pairs(baskets: Baskets, min_orders: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    pairs = baskets.frequent_pairs(min_orders).select(
        "item_1", "item_2", "baskets", "baskets_1", "baskets_2"
    )
    confidence = F.col("pair_orders") / F.col("orders_a")
    lift = (
        F.col("pair_orders")
        * float(baskets.count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    product_pairs = pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    return product_pairs.withColumns({"confidence": confidence, "lift": lift})


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that appear in at least ``min_orders`` orders."""
    return baskets.frequent_itemsets(min_orders, max_size).select(
        *(
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        F.size("items").cast("long").alias("set_size"),
        "baskets",
    )


def compute_product_pagerank(baskets: Baskets) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    return compute_pagerank(baskets).withColumnRenamed("item", "id_producto")
