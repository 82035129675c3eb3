"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, supports column pruning, and has accurate size
statistics, which let Spark decide safely whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.filesystem import Folder

_roots: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the active `scratch_scope` or the application exits."""
    return f"{_scope.get() or _application_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block on exit, so that they do not accumulate."""
    with Folder(spark, _application_root(spark)).temporary_folder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _application_root(spark: SparkSession) -> str:
    """Get or create this application's scratch root under the shared folder."""
    shared_folder = _shared_folder(spark)
    with _roots_lock:
        roots = _roots.setdefault(spark.sparkContext, {})
        if shared_folder not in roots:
            roots[shared_folder] = Folder(spark, shared_folder).application_folder()
        return roots[shared_folder]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def write_counted(rows: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write a new Parquet folder and return the number of rows passed to the writer."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count, computed in the same pass."""
    materialized_df, (row_count,) = materialize_observed(rows, F.count("*"))
    return materialized_df, row_count


def materialize_observed(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return the result with the given global aggregates, computed in the same pass."""
    observation = Observation()
    metrics = (
        aggregate.alias(f"aggregate{i}") for i, aggregate in enumerate(aggregates)
    )
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, [
        observation.get[f"aggregate{i}"] for i in range(len(aggregates))
    ]
