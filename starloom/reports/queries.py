"""Reports on the export and the stored star in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import customers, products, returns, sales, shipping
from starloom.retail.tables import StoredStar, order_lines
from starloom.sources.warehouse import scratch_table


def sales_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, sales and profit by order year and product category, matching a freshly built star.

    Each line uses the category from its product's first line, which may differ from its own. As in all reports,
    amounts are rounded to cents and summed exactly.
    """
    return sales.aggregate_by_year_and_category(order_lines(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order-level fact table with milestone dates and totals.

    Use it for metrics such as order size or fulfilment time. ``completed_on`` stays null until every line has a ship
    date.
    """
    return scratch_table(
        "order_facts", sales.aggregate_by_order(order_lines(spark, data_dir))
    )


def sales_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and customer counts by market, country, state and city.

    ``depth`` is the number of grouping levels, which distinguishes a subtotal from a location with a null name.
    Distinct customer counts are exact at every level.
    """
    return sales.build_geography_rollup(StoredStar(spark, data_dir))


def margin_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit margin by segment, category and discount, with all subtotals.

    Shows where discounts are unprofitable. ``rolled_up`` is a bitmask of the rolled-up columns: 4 for segment, 2 for
    category and 1 for discount. Facts with missing sales or profit are excluded.
    """
    return sales.build_margin_cube(StoredStar(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per sub-category with year-to-date, trailing and year-over-year metrics.

    The trailing window covers three calendar months. ``growth`` is null unless the same month a year earlier had
    positive sales.
    """
    return sales.compute_monthly_growth(StoredStar(spark, data_dir))


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year sales change into volume, price, new product and lost product effects.

    Prior-year sales plus the four effects equal current-year sales. Facts with a missing order date, sales or
    quantity are excluded.
    """
    return sales.build_yearly_bridge(StoredStar(spark, data_dir))


def shipping_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-ship lead time in days, by ship mode and priority.

    Returns the mean, median and 95th percentile. Facts with a missing date or a ship date before the order date are
    counted separately so that they do not bias the statistics.
    """
    return shipping.compute_lead_times(StoredStar(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unshipped lines per day and market.

    A line is open from its order date until the day before it ships, or indefinitely if it has no ship date. Days
    with no open lines are zero-filled.
    """
    return shipping.compute_backlog(StoredStar(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer.

    Each score is the customer's quintile among all customers, from 1 (worst) to 5 (best). Tied values get the same
    score.
    """
    return customers.compute_rfm_scores(StoredStar(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each monthly cohort that orders again in later months.

    A customer's cohort is the month of their first order. Months in which a cohort has no orders are omitted.
    """
    return customers.compute_cohort_retention(StoredStar(spark, data_dir))


def customer_month_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a periodic snapshot fact table of each customer's sales, including inactive months.

    There is a row for every month from a customer's first order onward, so lifetime sales as of any month can be read
    without aggregating history.
    """
    return scratch_table(
        "customer_months", customers.build_monthly_snapshot(StoredStar(spark, data_dir))
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four grains from persisted monthly HLL sketches.

    Distinct counts are not additive, but sketches can be merged, so the year, market and overall estimates do not
    rescan the facts.
    """
    return customers.estimate_reach(
        scratch_table(
            "reach_summaries",
            customers.build_reach_sketches(StoredStar(spark, data_dir)),
        )
    )


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per market and year.

    Products are ranked by sales, with ties broken by the lower product key.
    """
    return products.rank_top_products(StoredStar(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales.

    The best sellers that make up the first 80% are A, those up to 95% are B, and the long tail is C. Products without
    positive sales are excluded.
    """
    return products.assign_abc_classes(StoredStar(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that were ordered together at least twice.

    ``confidence`` is the fraction of the first product's orders that also contain the second. A ``lift`` above 1
    means that they co-occur more often than expected by chance.
    """
    return products.find_product_pairs(
        products.build_order_baskets(StoredStar(spark, data_dir))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that appear in at least five orders.

    These are candidates for bundle offers. Products within an itemset are sorted in ascending order, and every subset
    of two or more products is also listed.
    """
    return products.find_frequent_itemsets(
        products.build_order_baskets(StoredStar(spark, data_dir))
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    The score is PageRank after 20 iterations, with edges weighted by shared orders. High scores identify core
    products whose removal would also hurt sales of others.
    """
    return products.compute_product_pagerank(
        products.build_order_baskets(StoredStar(spark, data_dir))
    )


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to earlier sales in FIFO order, and report how long they were held.

    A return is a line with a negative quantity, and only matches sales of the same product to the same customer.
    Unmatched units are listed without a sale and indicate a data entry error or a purchase that predates the export.
    """
    return returns.match_returns(order_lines(spark, data_dir))
