"""Finding and reading raw files, by tasks and through Hadoop. All contents are made up."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lexitally.session import forced_settings
from lexitally.sources import listing, text_files
from lexitally.sources.listing import fingerprint, list_files
from lexitally.sources.text_files import read_corpus
from lexitally.storage import filesystem
from lexitally.storage.direct import DIRECT_SCHEMES_CONFIG_KEY
from tests import brute_force, inputs
from tests.comparing import max_partition_fraction, collect_sorted_rows


@pytest.fixture(params=["file", ""], ids=["by tasks", "through Hadoop"])
def either_way(request, spark):
    with forced_settings(spark, {DIRECT_SCHEMES_CONFIG_KEY: request.param}):
        yield


@pytest.fixture
def awkward_files(tmp_path, awkward_tables):
    tables = brute_force.InputTables(awkward_tables)
    input_dir = inputs.write_files(
        tmp_path / "_in", dict(tables.rows("text_files", "path", "content"))
    )
    return input_dir, sorted(tables.file_lines)


def write_wide_tree(directory):
    paths = (
        f"only/{'_.a'[n % 3]}{n % 12}/{n % 60}/{'f.'[n % 7 == 0]}{n}"
        for n in range(700)
    )
    return inputs.write_files(directory, dict.fromkeys(paths, "the"))


@pytest.mark.usefixtures("either_way")
def test_listing_matches_os_walk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_QUOTA", 2)
    monkeypatch.setattr(listing, "ENTRIES_AT_ONCE", 250)
    monkeypatch.setattr(filesystem, "STATUSES_AT_ONCE", 20)
    input_dir = write_wide_tree(tmp_path)
    all_files = [
        Path(parent, name) for parent, _, names in os.walk(input_dir) for name in names
    ]
    assert collect_sorted_rows(list_files(spark, input_dir)) == sorted(
        (f"file:{file}", 3, file.stat().st_mtime_ns // 10**6)
        for file in all_files
        if not brute_force.is_hidden(file)
    )


def test_listing_and_reading_are_distributed_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FOLDERS_PER_QUOTA", 2)
    monkeypatch.setattr(text_files, "TASK_BYTES", 50 * text_files.FILE_OPEN_COST_BYTES)
    input_dir = write_wide_tree(tmp_path)
    level_dfs = []
    original_store = listing.store
    with monkeypatch.context() as patch:
        patch.setattr(
            listing, "store", lambda df: level_dfs.append(df) or original_store(df)
        )
        patch.delattr(filesystem.FileLister, "children")
        patch.delattr(text_files, "_read_through_spark")
        for method_name in ("toArrow", "inputFiles"):
            patch.setattr(DataFrame, method_name, None)
        lines_df = read_corpus(spark, input_dir)
    assert lines_df.count() == 600
    assert (
        max_partition_fraction(level_dfs[-1]) < 0.4
        and max_partition_fraction(lines_df) < 0.2
    )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("small_bytes", [10**6, 5])
def test_all_read_strategies_return_same_lines(
    spark, awkward_files, monkeypatch, small_bytes
):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", small_bytes)
    monkeypatch.setattr(text_files, "BATCH_CHARACTERS", 3)
    input_dir, expected = awkward_files
    assert collect_sorted_rows(read_corpus(spark, input_dir)) == expected
    expected_for_glob = [
        row for row in expected if row[0].startswith(("_drafts/", "q/"))
    ]
    assert (
        collect_sorted_rows(read_corpus(spark, input_dir + "/{_d*,q}"))
        == expected_for_glob
    )


@pytest.mark.usefixtures("either_way")
def test_missing_paths_and_corrupt_files_raise_but_empty_directories_do_not(
    spark, tmp_path
):
    assert read_corpus(spark, str(tmp_path)).collect() == []
    for missing_path in ("nothing", "no*"):
        with pytest.raises(FileNotFoundError):
            read_corpus(spark, f"{tmp_path}/{missing_path}")
    input_dir = inputs.write_files(
        tmp_path, {"cut.gz": gzip.compress(os.urandom(999))[:-20]}
    )
    with pytest.raises(Exception, match=r"cut\.gz"):
        read_corpus(spark, input_dir).collect()


def test_fingerprint_depends_on_files_not_listing_strategy(spark, tmp_path):
    input_dir = inputs.write_files(tmp_path, {"a/b.txt": "the"})
    with forced_settings(spark, {DIRECT_SCHEMES_CONFIG_KEY: ""}):
        baseline = fingerprint(spark, input_dir)
    assert (
        fingerprint(spark, inputs.write_files(input_dir, {"_SUCCESS": ""})) == baseline
    )
    assert (
        fingerprint(spark, inputs.write_files(input_dir, {"_more/c.txt": ""}))
        != baseline
    )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    input_dir = inputs.write_files(
        tmp_path, {"a/b.txt": "the", "_c/d.txt": "of", "a/_e.txt": "to"}
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.texts.link./in", f"file:{input_dir}"
    )
    lines = collect_sorted_rows(read_corpus(spark, "viewfs://texts/in"))
    assert lines == [("_c/d.txt", "d.txt", "of"), ("a/b.txt", "b.txt", "the")]
