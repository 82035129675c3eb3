"""Readers for the Parquet tables in a data directory, used by the built-in queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import map_concurrently
from starloom.retail.model import (
    CALENDAR,
    CUSTOMER,
    GEOGRAPHY,
    ORDER_DETAIL,
    PRODUCT,
    SALES,
    SALES_STAR,
)
from starloom.sources.warehouse import open_warehouse

# Maps each sales star table to its name when stored as plain Parquet.
STORED_NAMES = {
    PRODUCT.table: "stored_products",
    CUSTOMER.table: "stored_customers",
    GEOGRAPHY.table: "stored_locations",
    ORDER_DETAIL.table: "stored_order_details",
    CALENDAR.table: "stored_dates",
    SALES: "stored_facts",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized export: ``row_id`` and the 23 export fields."""
    return read_table(spark, data_dir, "order_lines")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of order line inserts, updates and deletes, including redelivered events."""
    return read_table(spark, data_dir, "order_feed")


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw contents of the source CSV files, one row per record."""
    return read_table(spark, data_dir, "export_records")


class StoredStar(Mapping[str, DataFrame]):
    """Lazily opened sales star tables in a data directory, keyed by model table name.

    Reads the snapshot published by the latest refresh, falling back to the plain Parquet tables in `STORED_NAMES`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._snapshot = open_warehouse(spark, data_dir).snapshot()
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(STORED_NAMES)

    def __len__(self) -> int:
        return len(STORED_NAMES)

    def opened(self) -> StoredStar:
        """Open all six tables concurrently and return self. This is faster for jobs that use every table."""
        map_concurrently(self._spark, self.__getitem__, self)
        return self

    def _open(self, table: str) -> DataFrame:
        stored_name = STORED_NAMES[table]
        if (published := self._snapshot.get(table)) is not None:
            return published
        columns = (
            SALES_STAR.fact_columns
            if table == SALES
            else SALES_STAR.dimension(table).columns
        )
        return self._snapshot[stored_name].selectExpr(
            *(f"{name.lower()} AS {name}" for name in columns)
        )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the stored tables."""
    return df.toDF(*map(str.lower, df.columns))
