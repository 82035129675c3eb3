"""Sessions and data folders for the tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom import open_session
from tests.awkward import write_edge_case_tables
from tests.support import assert_plan_scales


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g -Xms2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Yield a session that plans small inputs like large ones and also uses less common settings.

    Auto-broadcast, partition coalescing and ANSI mode are disabled, and the time zone observes daylight saving time.
    The query plan of every table written in this session, including intermediate ones, must pass `assert_plan_scales`.
    """
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(name, value)
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        if (
            writer._df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "-1"
        ):
            assert_plan_scales(writer._df)
        write_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield session


@pytest.fixture(params=["spark", "as_if_large"])
def either_session(request):
    return request.getfixturevalue(request.param)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("awkward"))
