"""Sales lines partitioned by month. A new export overwrites only the partitions it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.facts import join_dimension_attributes
from starloom.plans.model import Tables
from starloom.retail.model import CALENDAR, SALES, SALES_STAR, parse_line_date
from starloom.sources.warehouse import Warehouse

MONTHLY_LINES = "monthly_lines"
UNKNOWN_MONTH = "unknown"


def initialize_monthly_lines(warehouse: Warehouse, star: Tables) -> None:
    """Rebuild `MONTHLY_LINES` from the star's fact table."""
    facts = join_dimension_attributes(
        star[SALES], SALES_STAR, star, order_date={"order_date": CALENDAR.day}
    )
    lines = _to_monthly_lines(
        facts.withColumnsRenamed(dict(SALES_STAR.carried)), origin="stored"
    )
    with warehouse.change() as change:
        change.replace(MONTHLY_LINES, lines, partition_by="order_month")


def reload_months(warehouse: Warehouse, lines: DataFrame) -> None:
    """Atomically overwrite the monthly partitions present in the export. Other partitions are not rewritten."""
    dated_lines = lines.withColumn("order_date", parse_line_date("order_date"))
    with warehouse.change() as change:
        change.replace_partitions(
            MONTHLY_LINES, _to_monthly_lines(dated_lines, origin="export")
        )


def _to_monthly_lines(lines: DataFrame, origin: str) -> DataFrame:
    month = F.coalesce(
        F.substring(F.col("order_date").cast("string"), 1, 7), F.lit(UNKNOWN_MONTH)
    )
    return lines.select(
        "order_date",
        *SALES_STAR.carried.values(),
        F.lit(origin).alias("origin"),
        month.alias("order_month"),
    )
