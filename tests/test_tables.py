"""Tests for Parquet tables and scratch space, including repeated, failed and retried writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit, raise_error, when

from postlytics.sources.folders import Folder, OwnedFolder
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import HashPartitioning, TimePartitioning
from postlytics.sources.scratch import ScratchSpace, get_checkpoint_root
from postlytics.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.support import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    count_spark_jobs,
    rows,
    count_rows_written,
)

SCHEMA = "id bigint, time timestamp, note string"
BY_DAY = TimePartitioning("time", "day")
DAY = 86_400


def make_notes(spark, note, *days):
    return make_df(
        spark, SCHEMA, [(day, timestamp_at(day * DAY), note) for day in days]
    )


def with_write_failure(df):
    return df.repartition(2).withColumn(
        "note", when(col("id") == 1, raise_error(lit("disk full")))
    )


def test_append_is_idempotent_per_write_id(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/t", SCHEMA)
    assert rows(table.read()) == []
    for write_id in ("a", "a", "b"):
        table.append(
            make_notes(spark, write_id, 0).select("note", "time", "id"), write_id
        )
    assert rows(table.read()) == [(0, timestamp_at(0), "a"), (0, timestamp_at(0), "b")]


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = AppendTable(spark, tmp_path, "id bigint")
    table.append(
        spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint"), "a"
    )
    assert rows(table.read()) == [(i,) for i in range(100)]


def test_failed_append_leaves_no_files_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        table.append(with_write_failure(make_notes(spark, "x", 0, 1)), "a")
    assert not get_file_mtimes(tmp_path)
    table.append(make_notes(spark, "x", 0, 1), "a")
    assert table.read().count() == 2


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], BY_DAY)
    table.upsert(
        make_notes(spark, "old", 0, 1).union(
            make_df(spark, SCHEMA, [(8, timestamp_at(DAY), "old"), (9, None, "old")])
        )
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for note in ("new", "repeat"):
        table.upsert(
            make_notes(spark, note, 1, 2), "a", deleted=make_notes(spark, "old", 0)
        )
    assert rows(table.read(), "id", "note") == [
        (1, "new"),
        (2, "new"),
        (8, "old"),
        (9, "old"),
    ]
    assert rows(table.read(["2025-03-02"], among=spark.range(5)), "id", "note") == [
        (1, "new")
    ]
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        and count_rows_written(tmp_path, mtimes_before) == 3
    )


def test_keyed_table_compaction_preserves_rows_and_keeps_existing_readers_valid(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], HashPartitioning("id", 1))
    for i in range(11):
        snapshot_df = table.read()
        table.upsert(
            make_notes(spark, str(i), 50, i),
            str(i),
            deleted=make_notes(spark, "", i - 2),
        )
        assert i != 9 or snapshot_df.count() == 3
    expected = [(9, "9"), (10, "10"), (50, "10")]
    assert (rows(table.read(), "id", "note"), len(table.read().inputFiles())) == (
        expected,
        2,
    )
    table.compact()
    assert (
        rows(spark.read.parquet(*table.read().inputFiles()), "id", "note") == expected
    )
    assert table.ends_with("10") and len(list(tmp_path.glob("writes=*"))) == 3


def test_multi_partition_upsert_commits_atomically_with_one_rename(
    spark, monkeypatch, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], BY_DAY)
    renames = []
    original_move_to = Folder.move_to
    monkeypatch.setattr(
        Folder,
        "move_to",
        lambda folder, target: renames.append(target)
        or original_move_to(folder, target),
    )
    table.upsert(make_notes(spark, "old", 0, 1, 2))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(with_write_failure(make_notes(spark, "new", 1, 2, 3)))
    assert get_file_mtimes(tmp_path) == mtimes_before and len(renames) == 1


def test_compaction_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    for i in range(3):
        table.append(make_notes(spark, str(i), 0, 1), f"w-{i}")
    table.compact()
    (first_day_file,) = tmp_path.glob("*/day=2025-03-01/*.parquet")
    for i in (2, 3):
        table.append(make_notes(spark, str(i), 1), f"w-{i}")
    table.compact()
    assert first_day_file.exists() and len(list(tmp_path.rglob("*.parquet"))) == 2
    assert [folder.name for folder in tmp_path.glob("batch=w*")] == ["batch=w-3"]
    assert rows(spark.read.parquet(str(tmp_path)), "id", "note") == [
        (d, str(n)) for d in (0, 1) for n in range(3 + d)
    ]


def test_compaction_writes_one_file_per_task_near_target_size(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    target_bytes = 100_000
    df = spark.range(30_000).selectExpr(
        "id", f"timestamp_seconds(id % 3 * {DAY}) time", "sha(string(id)) note"
    )
    table.append(df, "w-0")
    table.compact(target_bytes)
    files = list(tmp_path.rglob("*.parquet"))
    assert all(
        0.7 * target_bytes < file.stat().st_size < 1.2 * target_bytes for file in files
    )
    assert len({file.name.split("-")[1] for file in files}) == len(files) > 10
    assert rows(table.read()) == rows(df)


def test_noop_compaction_and_file_counts_run_no_spark_jobs(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    table.append(make_notes(spark, "a", 0, 1), "w-0")
    assert count_spark_jobs(spark, table.compact) > 0
    assert count_spark_jobs(spark, table.compact) == 0
    assert count_spark_jobs(spark, table.file_counts) == 0


def test_compaction_preserves_null_timestamps_and_duplicates_and_skips_empty_writes(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path / "my table", SCHEMA, BY_DAY)
    assert table.file_counts() == {}
    edge_case_rows = [
        (None, None, None),
        (1, timestamp_at(0), ""),
        (1, timestamp_at(0), ""),
    ]
    for i, records in enumerate([edge_case_rows, [], edge_case_rows]):
        table.append(make_df(spark, SCHEMA, records), f"w-{i}")
    assert table.file_counts() == {"1970-01-01": 2, "2025-03-01": 2}
    table.compact()
    assert table.file_counts() == {"1970-01-01": 1, "2025-03-01": 1}
    assert rows(table.read()) == rows(make_df(spark, SCHEMA, edge_case_rows * 2))


def test_partition_size_includes_previously_compacted_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    target_bytes = 20_000
    table.append(
        spark.range(2_000).select(
            "id", lit(timestamp_at(0)).alias("time"), expr("sha(string(id)) note")
        ),
        "w-0",
    )
    table.compact()
    table.append(make_notes(spark, "late", 0), "w-1")
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    table.compact(target_bytes)
    assert table.file_counts() == {"2025-03-01": -(-total_bytes // target_bytes)}


def test_interrupted_compaction_does_not_duplicate_rows_and_completes_on_next_run(
    spark, monkeypatch, tmp_path
):
    table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    original_delete = OwnedFolder.delete

    def fail_deleting_second_batch(folder):
        if "w-1" in folder.path:
            raise OSError("power cut")
        original_delete(folder)

    for i in range(3):
        table.append(make_notes(spark, str(i), 0), f"w-{i}")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(OwnedFolder, "delete", fail_deleting_second_batch)
        table.compact()
    reopened_table = AppendTable(spark, tmp_path, SCHEMA, BY_DAY)
    assert rows(reopened_table.read(), "note") == [("0",), ("1",), ("2",)]
    reopened_table.compact()
    assert rows(spark.read.parquet(str(tmp_path)), "note") == [("0",), ("1",), ("2",)]


def test_partition_overwrite_clears_listed_partitions_and_rejects_rows_outside_them(
    spark, tmp_path
):
    table = PartitionedTable(spark, tmp_path, SCHEMA, BY_DAY)
    table.replace(make_notes(spark, "old", 0, 1, 2))
    table.replace(make_notes(spark, "new", 0), ["2025-03-01", "2025-03-02"])
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_notes(spark, "stray", 2), ["2025-03-01"])
    assert rows(table.read(), "id", "note") == [(0, "new"), (2, "old")]


@pytest.mark.parametrize("unit", ["hour", "day", "week"])
def test_read_since_filters_with_microsecond_precision(spark, tmp_path, unit):
    df = make_df(
        spark,
        SCHEMA,
        [
            (0, None, ""),
            (1, timestamp_at(99.999999), ""),
            (2, timestamp_at(100), ""),
            (3, timestamp_at(9 * DAY), ""),
        ],
    )
    append_table = AppendTable(
        spark, f"{tmp_path}/a", SCHEMA, TimePartitioning("time", unit)
    )
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/k", SCHEMA, ["id"], TimePartitioning("time", unit)
    )
    append_table.append(df, "a")
    keyed_table.upsert(df)
    assert (
        rows(append_table.read_since(timestamp_at(100)), "id")
        == rows(keyed_table.read_since(timestamp_at(100)), "id")
        == [(2,), (3,)]
    )


def test_previous_snapshot_remains_readable_after_one_replace(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.replace(make_notes(spark, "first", 0), version=3)
    snapshot_df = table.read()
    table.replace(make_notes(spark, "second", 0), version=7)
    table.replace(make_notes(spark, "repeat", 0), version=7)
    assert (
        rows(snapshot_df, "note") == rows(table.read(before=7), "note") == [("first",)]
    )
    assert rows(table.read(), "note") == [("second",)]


def test_snapshots_from_previous_run_are_hidden_but_not_deleted(spark, tmp_path):
    for note in ("first", "second"):
        SnapshotTable(spark, tmp_path, SCHEMA, keep=0).replace(
            make_notes(spark, note, 0)
        )
    assert rows(spark.read.parquet(str(tmp_path)), "note") == [("second",)]
    assert get_file_mtimes(tmp_path / "_superseded")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        materialized_df = scratch.keep(spark.range(3))
        assert materialized_df.count() == 3
        assert all(str(checkpoint_dir) in file for file in materialized_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
