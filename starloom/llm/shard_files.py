"""Write shards as directories that a training job reads sequentially, with a manifest for integrity checks.

``data/shard=N`` holds a shard's Parquet files, whose names sort in slot order. ``manifest`` is written
last, so its presence marks the output as complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.hashing import key_hash
from starloom.sources.filesystem import Folder

_STATS_COLUMNS = ("n_rows", "checksum")


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the result of `assign_shards` to a new folder, and return each ``shard``'s ``n_rows`` and ``checksum``.

    Range partitioning spreads a large shard across tasks. Empty shards get no directory or manifest entry.
    Existing data is never overwritten: the job fails if the folder already contains shards.
    """
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/data")
    _manifest(sharded_df).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def find_corrupt_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``shard`` that is missing or has had rows added, removed or modified since it was written."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    if not any(
        name.startswith("shard=") for name in Folder(spark, folder).children("data")
    ):
        return manifest_df.select("shard")
    combined_df = manifest_df.unionByName(
        _manifest(spark.read.parquet(f"{folder}/data"))
    )
    return (
        combined_df.groupBy("shard", *_STATS_COLUMNS)
        .count()
        .where("count = 1")
        .select("shard")
        .distinct()
    )


def _manifest(sharded_df: DataFrame) -> DataFrame:
    """Compute each shard's row count and checksum.

    The checksum covers every column except ``shard``. Including ``slot`` stops duplicate rows canceling out under XOR.
    """
    quoted_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in sharded_df.columns
        if name != "shard"
    )
    return (
        sharded_df.groupBy("shard")
        .agg(F.count("*"), F.bit_xor(key_hash(*quoted_cols)))
        .toDF("shard", *_STATS_COLUMNS)
    )
