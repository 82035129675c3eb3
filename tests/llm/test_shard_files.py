"""Test shard directories by reading them back without Spark. All data corruption here is simulated."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.llm.shard_files import find_corrupt_shards, write_shards
from starloom.llm.sharding import assign_shards, text_group, text_size
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_rows, table

SHARDED_SCHEMA = "text string, shard int, slot long"


def test_shard_files_sorted_by_name_preserve_slot_order(scattered, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *["copy"] * 150,
        *(generate_text(seed, 99) for seed in range(100)),
    ]
    docs = make_documents(scattered, texts).withColumns(
        {"n_rows": F.lit("mine"), "a.b": F.lit(1)}
    )
    sharded_df = assign_shards(docs, 4, text_size(), text_group(), F.col("doc_id"))
    manifest = dict(
        collect_sorted_rows(write_shards(sharded_df, str(tmp_path)), "shard", "n_rows")
    )
    files_by_shard = {
        shard: sorted(tmp_path.glob(f"data/shard={shard}/*.parquet"))
        for shard in manifest
    }
    texts_by_id = {}
    for shard, paths in files_by_shard.items():
        rows = [
            row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(manifest[shard]))
        texts_by_id |= {row["doc_id"]: row["text"] for row in rows}
    assert (
        texts_by_id == dict(enumerate(texts))
        and max(map(len, files_by_shard.values())) > 1
    )
    assert find_corrupt_shards(scattered, str(tmp_path)).isEmpty()


def test_detects_modified_missing_and_unexpected_rows(spark, tmp_path):
    sharded_df = table(
        spark,
        SHARDED_SCHEMA,
        [("same", shard, slot) for shard in range(4) for slot in range(2)],
    )
    write_shards(sharded_df, str(tmp_path / "written")).write.parquet(
        str(tmp_path / "manifest")
    )
    assert collect_sorted_rows(find_corrupt_shards(spark, str(tmp_path))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    for shard, texts in {
        0: ["same", "same"],
        1: ["sane", "sane"],
        2: ["same"],
        7: ["same"],
    }.items():
        (shard_dir := tmp_path / f"data/shard={shard}").mkdir(parents=True)
        pq.write_table(
            pa.table({"text": texts, "slot": range(len(texts))}),
            shard_dir / "copy.parquet",
        )
    assert collect_sorted_rows(find_corrupt_shards(spark, str(tmp_path))) == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]


def test_empty_input_writes_empty_manifest_and_overwrite_raises(spark, tmp_path):
    assert write_shards(table(spark, SHARDED_SCHEMA, []), str(tmp_path)).isEmpty()
    assert find_corrupt_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(table(spark, SHARDED_SCHEMA, [("new", 0, 0)]), str(tmp_path))
