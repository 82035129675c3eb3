"""Warehouse tests: table publishing and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from starloom import Warehouse, WarehouseError, open_warehouse
from starloom.concurrency import map_concurrently
from starloom.sources.scratch import materialize, scratch_path, scratch_scope
from tests.support import collect_sorted_rows, table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_failed_transaction_publishes_no_tables(spark, warehouse):
    warehouse.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(PySparkException):
        warehouse.replace(
            {
                "a": spark.range(5),
                "b": spark.range(5).selectExpr(
                    "if(id < 4, id, raise_error('no')) AS id"
                ),
            }
        )
    assert [warehouse.read(name).count() for name in "ab"] == [1, 2]


def test_snapshot_is_isolated_from_later_writes(spark, warehouse):
    snapshot = warehouse.replace({"a": spark.range(1)})
    warehouse.replace({"a": warehouse.read("a").union(spark.range(2))})
    assert (snapshot["a"].count(), warehouse.read("a").count()) == (1, 3)
    (superseded_dir,) = warehouse.superseded_folders()
    assert all(
        urlparse(file).path.startswith(urlparse(superseded_dir).path)
        for file in snapshot["a"].inputFiles()
    )


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse):
    map_concurrently(
        spark,
        lambda size: Warehouse(spark, warehouse.root.location).replace(
            {f"t{size}": spark.range(size)}
        ),
        range(8),
    )
    assert [warehouse.read(f"t{size}").count() for size in range(8)] == list(range(8))


def test_conflicting_write_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(WarehouseError, match="Another job"), warehouse.change() as txn:
        txn.append("a", spark.range(1))
        warehouse.replace({"a": spark.range(2)})
    assert warehouse.read("a").count() == 2


def test_plain_parquet_tables_are_read_but_not_modified(spark, tmp_path, warehouse):
    spark.range(2).write.parquet(str(tmp_path / "a"))
    with warehouse.change() as txn:
        txn.append("a", table(spark, "ID int", [(7,)]))
    assert collect_sorted_rows(warehouse.read("a")) == [(0,), (1,), (7,)]
    assert spark.read.parquet(str(tmp_path / "a")).count() == 2
    with pytest.raises(WarehouseError, match="No table b"):
        warehouse.read("b")


def test_appends_are_compacted_without_rewriting_large_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starloom.sources.warehouse.MAX_APPENDED_FOLDERS", 3)
    (large_file,) = warehouse.replace({"a": spark.range(100, 50_100, numPartitions=1)})[
        "a"
    ].inputFiles()
    for i in range(8):
        with warehouse.change() as txn:
            txn.append("a", spark.range(i, i + 1, numPartitions=1))
    df = warehouse.read("a")
    assert df.count() == 50_008 and collect_sorted_rows(df.where("id < 100")) == [
        (i,) for i in range(8)
    ]
    assert large_file in df.inputFiles() and len(df.inputFiles()) < 9


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    schema = "month string, amount long"
    with warehouse.change() as txn:
        txn.replace(
            "a",
            table(spark, schema, [("01", 1), ("02", 2), ("a/b", 3)]),
            partition_by="month",
        )
    untouched_files = {
        file for file in warehouse.read("a").inputFiles() if "month=01" in file
    }
    for _ in range(2):
        with warehouse.change() as txn:
            txn.replace_partitions("a", table(spark, schema, [("02", 20), (None, 40)]))
    assert collect_sorted_rows(warehouse.read("a")) == [
        (None, 40),
        ("01", 1),
        ("02", 20),
        ("a/b", 3),
    ]
    assert untouched_files and untouched_files <= set(warehouse.read("a").inputFiles())


def test_appended_partitions_are_compacted_and_pruned_on_read(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starloom.sources.warehouse.MAX_APPENDED_FOLDERS", 2)
    for month in (1, 2, 2, 2):
        with warehouse.change() as txn:
            txn.append(
                "a",
                table(spark, "amount long, month int", [(7, month)]),
                partition_by="month",
            )
    pruned_df = warehouse.snapshot().partitions("a", [2, 3])
    assert (
        collect_sorted_rows(pruned_df) == [(7, 2)] * 3
        and len(pruned_df.inputFiles()) == 1
    )
    assert (
        warehouse.read("a").count() == 4
        and warehouse.snapshot().partitions("a", [3]).isEmpty()
    )


def test_failed_catalog_transaction_restores_existing_external_table(
    spark, tmp_path, monkeypatch
):
    def simulate_outage(*args):
        raise OSError("An outage, made up for the test")

    warehouse = open_warehouse(spark, "catalog:shared")
    external_df = spark.range(3).selectExpr("id", "id % 2 AS part")
    external_df.write.saveAsTable(
        "shared.a", partitionBy="part", path=str(tmp_path / "theirs")
    )
    monkeypatch.setattr(Warehouse, "_claim", simulate_outage)
    with pytest.raises(OSError):
        warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    assert collect_sorted_rows(spark.table("shared.a")) == collect_sorted_rows(
        external_df
    ) and not spark.catalog.tableExists("shared.b")


def test_catalog_tables_reflect_appends_and_schema_changes(spark):
    warehouse = open_warehouse(spark, "catalog:changing")
    warehouse.replace({"a": spark.range(1)})
    with warehouse.change() as txn:
        txn.append("a", spark.range(2))
    assert collect_sorted_rows(spark.table("changing.a")) == [(0,), (0,), (1,)]
    warehouse.replace({"a": table(spark, "name string", [("x",)])})
    assert collect_sorted_rows(spark.table("changing.a"), "name") == [("x",)]


def test_managed_catalog_table_is_never_dropped(spark):
    warehouse = open_warehouse(spark, "catalog:managed")
    spark.range(3).write.saveAsTable("managed.a")
    with pytest.raises(WarehouseError, match="not an external table"):
        warehouse.replace({"a": spark.range(1)})
    assert warehouse.read("a").count() == 3


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(scratch_path(spark, "test")).path.startswith(
        urlparse(checkpoint_dir).path
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = map_concurrently(spark, materialize, [outer_df])
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3
