"""Shared test helpers for comparing results and building small inputs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a small DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no operators that would fail at scale. Requires auto-broadcast to be disabled."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan), plan
    for broadcast in plan.split("BroadcastExchange")[1:]:
        assert re.search(r"\w*Scan", broadcast)[0] == "LocalTableScan", plan


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records written by its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_writes() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            stage.stageId(): stage.shuffleWriteRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    previous_stages = get_shuffle_writes()
    job()
    return sum(
        row_count
        for stage_id, row_count in get_shuffle_writes().items()
        if stage_id not in previous_stages
    )


def run_duckdb_query(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and return all rows."""
    with database(data_dir) as connection:
        return connection.sql(query).fetchall()


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding floats in the sort key to tolerate floating-point error."""

    def sort_key(row: tuple) -> list:
        return [
            (
                (0, 0)
                if value is None
                else (1, round(value, 4) if isinstance(value, float) else value)
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list, query: str, data_dir: str | Path
) -> None:
    """Assert that a collected result has the same column names, types and rows as the DuckDB query."""
    with database(data_dir) as connection:
        expected = connection.sql(query)
        assert dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(rows, expected.fetchall())
