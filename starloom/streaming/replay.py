"""Backfill: run a streaming job over rows that are already stored in a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.filesystem import Folder
from starloom.sources.scratch import scratch_path, write_counted
from starloom.sources.warehouse import Snapshot, Warehouse
from starloom.streaming.batches import StreamTarget

StreamingJob = Callable[[DataFrame, StreamTarget], StreamingQuery]


def replay(
    source_df: DataFrame,
    schema: str,
    job: StreamingJob,
    warehouse: Warehouse,
    num_batches: int = 3,
    batch_key: str | None = None,
) -> Snapshot:
    """Replay ``source_df`` unchanged through a streaming job in micro-batches and return a snapshot of its tables.

    Row order is not guaranteed, but rows with the same value in the ``batch_key`` column share a batch. The job
    stops after each batch and resumes from its checkpoint, as it would on a periodic schedule.
    """
    spark = source_df.sparkSession
    folder = Folder(spark, scratch_path(spark, "replay"))
    batched_df = source_df.withColumn(
        "batch",
        F.pmod(F.xxhash64(batch_key or F.monotonically_increasing_id()), num_batches),
    )
    if not write_counted(batched_df, folder.path("waiting"), partition_by="batch"):
        # Write one empty batch so the job still creates its tables.
        source_df.write.parquet(folder.path("waiting/batch=0"))
    folder.make_folder("inbox")
    stream_df = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder.path("inbox"))
    )
    for name in folder.children("waiting"):
        if name.startswith("batch="):
            if not folder.rename(
                f"waiting/{name}", f"inbox/{name.removeprefix('batch=')}"
            ):
                raise OSError(f"Could not deliver {folder.path(f'waiting/{name}')}")
            job(
                stream_df, StreamTarget(warehouse, folder.path("checkpoint"))
            ).awaitTermination()
    return warehouse.snapshot()
