"""Tests for table storage, scratch directories and file retention."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import LONG, RAW_FILES, STRING, struct
from skyledger.sources.archive import expire_files, file_archive
from skyledger.storage import scratch
from skyledger.storage.table import SUPERSEDED_DIR, Table
from tests.builders import create_df, collect_tuples, utc
from tests.faults import Stopped, stopped_at_commit

SCHEMA = struct(day=LONG, name=STRING)
NOW = utc("2024-06-15T12:00")


def rows(spark, *pairs):
    return create_df(spark, (dict(zip(SCHEMA.names, pair)) for pair in pairs), SCHEMA)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA, {"day": "day"})


def test_missing_table_reads_as_empty_and_prepare_is_idempotent(spark, table):
    assert not table.exists() and table.read().isEmpty()
    assert spark.read.parquet(table.prepare().path).schema == SCHEMA
    table.append(rows(spark, (1, "a")))
    table.prepare()
    assert collect_tuples(table.read()) == [(1, "a")]


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.overwrite(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    original_files = table.read([1]).inputFiles()
    table.replace(rows(spark, (2, "new")), [2, 3])
    assert collect_tuples(table.read()) == [(1, "a"), (2, "new")]
    assert table.read([1]).inputFiles() == original_files and len(original_files) == 1
    assert collect_tuples(spark.read.parquet(table.path), "day", "name") == [
        (1, "a"),
        (2, "new"),
    ]


@pytest.mark.parametrize("renames", range(1, 7))
def test_prepare_completes_interrupted_partition_swap(
    spark, table, start_new_run, renames
):
    table.overwrite(rows(spark, (1, "a"), (2, "b"), (3, "c"), (4, "d")))
    start_new_run()
    with stopped_at_commit("a table", renames), pytest.raises(Stopped):
        table.replace(rows(spark, (2, "x"), (3, "y")), [2, 3, 4])
    assert collect_tuples(table.prepare().read()) == [(1, "a"), (2, "x"), (3, "y")]


def test_unpartitioned_upsert_rewrites_table_and_empty_append_adds_no_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, (1, "a"), (2, "b")))
    table.upsert(rows(spark, (2, "c")), ["day"])
    files_before = list_data_files(tmp_path)
    table.append(rows(spark))
    assert collect_tuples(spark.read.parquet(table.path)) == [(1, "a"), (2, "c")]
    assert list_data_files(tmp_path) == files_before


def test_skewed_partition_is_split_across_write_tasks(spark, table, as_if_huge):
    skewed_df = rows(spark, *((1, f"row {n}") for n in range(100)), (2, "a"), (2, "b"))
    table.overwrite(skewed_df, sized_like=skewed_df)
    assert len(table.read([1]).inputFiles()) > 1
    assert len(table.read([2]).inputFiles()) == 1
    assert collect_tuples(table.read()) == collect_tuples(skewed_df)


def test_failed_write_or_unexpected_partition_leaves_table_unchanged(spark, table):
    table.overwrite(rows(spark, (1, "a")))
    failing_df = table.read().withColumn(
        "name", F.raise_error("task failed").cast("string")
    )
    with pytest.raises(Exception, match="task failed"):
        table.overwrite(failing_df)
    with pytest.raises(ValueError, match="day=2"):
        table.replace(rows(spark, (2, "stray")), [1])
    assert collect_tuples(table.read()) == [(1, "a")]


def test_insert_absent_keeps_existing_rows_and_upsert_replaces_them(spark, table):
    table.insert_absent(rows(spark, (1, "a")), ["day"])
    table.insert_absent(rows(spark, (1, "x"), (2, "b")), ["day"])
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]
    table.upsert(rows(spark, (2, "y"), (3, "z")), ["day"])
    assert collect_tuples(table.read()) == [(1, "a"), (2, "y"), (3, "z")]


def test_existing_rows_remain_readable_after_add_column(spark, table):
    table.append(rows(spark, (1, "a")))
    for _ in range(2):
        table.add_column("size", LONG)
    table.append(rows(spark, (2, "b")).withColumn("size", F.lit(5)))
    assert collect_tuples(table.read()) == [(1, "a", None), (2, "b", 5)]
    assert collect_tuples(spark.read.parquet(table.path), "name", "size") == [
        ("a", None),
        ("b", 5),
    ]


def test_superseded_files_are_deleted_only_by_the_run_that_wrote_them(
    spark, table, tmp_path, start_new_run
):
    table.overwrite(rows(spark, (1, "a"), (2, "b")))
    start_new_run()
    for name in "cde":
        table.replace(rows(spark, (2, name)), [2])
    assert len(list_data_files(tmp_path)) == 3
    assert collect_tuples(spark.read.parquet(table.path), "day", "name") == [
        (1, "a"),
        (2, "e"),
    ]
    (superseded_file,) = list_data_files(tmp_path / "a table" / SUPERSEDED_DIR)
    assert collect_tuples(spark.read.parquet(str(superseded_file))) == [("b",)]


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other job").mkdir()
    with scratch.ScratchDir(spark) as scratch_dir:
        assert scratch_dir.hold(rows(spark, (1, "a"))).count() == 1
        assert list_data_files(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["other job"]


def test_scratch_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def make_file_record(name: str, age: timedelta) -> dict:
    return {"file_name": name, "modified_at": NOW - age, "content": name}


def test_retention_removes_only_json_files_strictly_older_than_cutoff(
    spark, tmp_path, start_new_run
):
    max_age = timedelta(days=30)
    retained = [
        make_file_record("new.json", max_age / 10),
        make_file_record("edge.json", max_age),
        make_file_record("old.txt", max_age * 2),
    ]
    retained.append(make_file_record("old.JSON", max_age * 2))
    expired = [
        make_file_record("over.json", max_age + timedelta(microseconds=1)),
        make_file_record("old.json", max_age * 3),
    ]
    archive = file_archive(spark, str(tmp_path))
    archive.overwrite(create_df(spark, retained + expired, RAW_FILES))

    assert expire_files(file_archive(spark, str(tmp_path)), NOW) == (2, 2)
    assert expire_files(archive, NOW) == (0, 0)
    assert collect_tuples(archive.read()) == collect_tuples(
        create_df(spark, retained, RAW_FILES)
    )
    assert spark.read.parquet(*map(str, list_data_files(tmp_path))).count() == len(
        retained
    )

    start_new_run()
    assert expire_files(file_archive(spark, str(tmp_path)), NOW, days=1) == (2, 0)
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "file_name") == [
        ("old.JSON",),
        ("old.txt",),
    ]


def test_retention_is_noop_for_missing_archive(spark, tmp_path):
    assert expire_files(file_archive(spark, str(tmp_path / "missing")), NOW) == (0, 0)
    assert not (tmp_path / "missing").exists()
