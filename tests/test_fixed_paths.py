"""Tests for tables published at fixed paths, as seen by external readers that access the files directly."""

import pyarrow.parquet as pq
import pytest

from starloom import Warehouse, open_warehouse
from starloom.sources.filesystem import Folder


def read_visible_ids(warehouse_dir, table_name):
    files = (warehouse_dir / "current" / table_name).rglob("*.parquet")
    return sorted(
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    fixed_warehouse = open_warehouse(spark, f"fixed:{tmp_path}")
    fixed_warehouse.replace({"a": spark.range(3), "b": spark.range(2)})
    return fixed_warehouse


def test_subsequent_load_updates_fixed_paths_without_prefix(spark, warehouse, tmp_path):
    previous_df = warehouse.read("a")
    with open_warehouse(spark, str(tmp_path)).change() as change:
        change.replace("a", spark.range(7, 8))
        change.append("b", spark.range(1))
    assert (read_visible_ids(tmp_path, "a"), read_visible_ids(tmp_path, "b")) == (
        [7],
        [0, 0, 1],
    )
    assert previous_df.count() == 3


def test_failure_before_publish_leaves_fixed_paths_unchanged(
    spark, warehouse, tmp_path
):
    with pytest.raises(ZeroDivisionError), warehouse.change() as change:
        change.replace("a", spark.range(9))
        raise ZeroDivisionError
    assert read_visible_ids(tmp_path, "a") == [0, 1, 2]


def test_repeated_rename_failure_rolls_back_all_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    rename, failures = Folder.rename, [True, True]

    def fail_rename_twice(folder, name, new_name):
        return not (new_name == "current/b" and failures and failures.pop()) and rename(
            folder, name, new_name
        )

    monkeypatch.setattr(Folder, "rename", fail_rename_twice)
    with pytest.raises(OSError), warehouse.change() as change:
        change.replace("a", spark.range(9))
        change.replace("b", spark.range(9))
    assert (read_visible_ids(tmp_path, "a"), read_visible_ids(tmp_path, "b")) == (
        [0, 1, 2],
        [0, 1],
    )
    assert warehouse.read("a").count() == 3


def test_next_load_recovers_from_interrupted_load(
    spark, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_publish", lambda *args: None)
        warehouse.replace({"a": spark.range(9)})
    warehouse.replace({"b": spark.range(1)})
    assert (read_visible_ids(tmp_path, "a"), read_visible_ids(tmp_path, "b")) == (
        [0, 1, 2],
        [0],
    )
