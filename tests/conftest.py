"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lexitally.session import build_session
from lexitally.vocabulary import Vocabulary
from tests import inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("lexitally tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames a test writes to Parquet, keyed by path in write order."""
    original_write = DataFrameWriter.parquet
    dfs_by_path = {}

    def record_write(writer, path, *args, **kwargs):
        dfs_by_path[path] = writer._df
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.of(spark)


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to the medium-sized sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample collections", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """A small collection full of nulls, copies, ties and unusual names."""
    return inputs.write_tables(
        tmp_path_factory.mktemp("awkward"), **inputs.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write a dataset in which every table except the vocabulary is empty."""
    return inputs.write_tables(tmp_path_factory.mktemp("empty"))
