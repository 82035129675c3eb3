"""Queries that run full loads of the sales star from a data directory into a scratch warehouse and read them back."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.plans.calendar import build_continuous_calendar
from starloom.plans.dimensions import build_dimension
from starloom.plans.model import Calendar, Dimension, Link, StarModel, Tables
from starloom.plans.snowflake import build_snowflake_levels
from starloom.retail.model import (
    CALENDAR,
    CUSTOMER,
    GEOGRAPHY,
    ORDER_DETAIL,
    PRODUCT,
    SALES,
    SALES_STAR,
    parse_line_date,
)
from starloom.retail.tables import (
    StoredStar,
    export_records,
    order_lines,
    read_table,
    table_path,
)
from starloom.sources.scratch import scratch_path
from starloom.sources.warehouse import FixedPathWarehouse, scratch_warehouse

REPORTING_CALENDAR = replace(
    CALENDAR,
    attributes={
        **CALENDAR.attributes,
        "quarter_no": "quarter",
        "iso_year": "iso_year",
        "iso_week": "iso_week",
        "iso_weekday": "iso_weekday",
    },
)

# A second star schema, over order headers. It is fully declarative and needs no custom load code.
ORDERS_STAR = StarModel(
    fact="fact_order",
    position="o_orderkey",
    links=(
        Link(
            "status",
            "status_key",
            Dimension(
                "dim_status",
                "status_key",
                {"status": "o_orderstatus", "priority": "o_orderpriority"},
            ),
        ),
        Link(
            "o_orderdate",
            "date_key",
            Calendar("dim_day", "date_key", "day", {"year": "year", "month": "month"}),
        ),
    ),
    carried={"o_orderkey": "o_orderkey", "o_totalprice": "o_totalprice"},
)


class _SimulatedRefreshFailure(Exception):
    """Raised to abort a refresh when testing failure recovery."""


def _row_counts(star: Tables, name: str) -> DataFrame:
    counts = (
        star[table].agg(F.lit(table).alias("table_name"), F.count("*").alias(name))
        for table in SALES_STAR.tables
    )
    return reduce(DataFrame.union, counts)


def dim_date_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension over the export's full range, with quarter, ISO week and ordered and shipped line counts.

    The loaded calendar contains only dates present in the data, so reports on it omit days with no activity. This
    one includes those days with zero counts. Unparseable dates are ignored.
    """
    date_cols = {
        "lines_ordered": parse_line_date("order_date"),
        "lines_shipped": parse_line_date("ship_date"),
    }
    return build_continuous_calendar(
        order_lines(spark, data_dir), REPORTING_CALENDAR, date_cols
    )


def dim_geography_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snowflaked country, state and city tables in which each member references its parent.

    Returns the union of the three tables, labeled by ``geo_level``. The same name under two parents produces two
    members, so totals roll up unambiguously.
    """
    levels = build_snowflake_levels(
        order_lines(spark, data_dir), ["country", "state", "city"], SALES_STAR.position
    )
    written = scratch_warehouse(spark).replace(levels)
    return reduce(
        DataFrame.union,
        (
            written[level].select(F.lit(level).alias("geo_level"), "*")
            for level in levels
        ),
    )
