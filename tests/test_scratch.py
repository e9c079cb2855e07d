"""Tests for scratch storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lexitally.session import use_default_settings
from lexitally.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    get_shared_dir,
    store,
    workspace,
)


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_scratch_storage_uses_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_DIR_KEY: f"file://{tmp_path}/"})
    assert get_shared_dir(spark) == get_shared_dir(spark)
    assert all(str(tmp_path) in file for file in store(spark.range(3)).inputFiles())
    checkpoint(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    spark = make_session_without_checkpoint_dir("local[2]")
    get_shared_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with use_default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_workspace_deletes_only_its_own_temporary_tables(spark, tmp_path):
    existing_df = store(spark.range(3))
    with workspace(spark) as keep:
        temp_df = store(existing_df)
        temp_files = [
            Path(file.removeprefix("file://")) for file in temp_df.inputFiles()
        ]
        retained_df = keep(temp_df)
        explicit_path_df = store(temp_df, f"{tmp_path}/named")
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert [df.count() for df in (existing_df, retained_df, explicit_path_df)] == [
        3,
        3,
        3,
    ]
