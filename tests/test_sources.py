"""Tests for text file sources, the checkpoint directory, and versioned and change log tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from vecgroups.sources import text_files, workspace
from vecgroups.sources.parts import ChangeLogTable, PartStore, VersionedTable
from vecgroups.streaming.job import sum_by_key


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"id{line_no},{line_no}" for line_no in range(1, 3001)]
    (tmp_path / "set_id=-7").mkdir()
    (tmp_path / "set_id=-7" / "a.txt").write_text("\n".join(lines[:2000]))
    (tmp_path / "set_id=-7" / "b.txt").write_text("\n".join(lines[2000:]) + "\n")
    (tmp_path / "12.csv").write_bytes(b"a,1\r\n\r\nb,2\r\n")
    (tmp_path / "13.csv.gz").write_bytes(gzip.compress(b"c,3\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    expected = [(-7, line_no, line) for line_no, line in enumerate(lines, start=1)]
    expected += [(12, 1, "a,1"), (12, 2, ""), (12, 3, "b,2"), (13, 1, "c,3")]
    assert sorted(text_files.read_lines(session, str(tmp_path)).collect()) == expected


def test_files_without_set_id_map_to_separate_sets(spark, tmp_path):
    names = ["2025.01.csv", "2025.02.csv", "south side.csv"]
    for name in names:
        (tmp_path / name).write_text(name)
    pattern = f"{tmp_path}/*.csv"
    lines = (
        text_files.read_lines(spark, pattern)
        .join(text_files.map_files_to_sets(spark, pattern), "set_id")
        .collect()
    )
    assert sorted((Path(row.path).name, row.line_no, row.line) for row in lines) == [
        (name, 1, name) for name in names
    ]


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_checkpoint_path(spark, "job").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).rglob("rdd-*"))
    workspace.settle(spark.range(3))
    assert set(Path(checkpoint_dir).rglob("rdd-*")) > checkpoints_before


def test_checkpoint_scope_removes_only_its_unretained_checkpoints(spark, tmp_path):
    def list_checkpoints():
        return {
            path.parent
            for path in Path(workspace.get_checkpoint_dir(spark)).rglob("part-*")
        }

    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    checkpoints_before = list_checkpoints()
    with workspace.tidy_step(spark) as retain_outer:
        with workspace.tidy_step(spark) as retain_inner:
            inner_df = retain_inner(
                workspace.settle_as_table(workspace.settle(input_df))
            )
        retained_df = retain_outer(workspace.settle(inner_df))
    assert (
        len(list_checkpoints() - checkpoints_before) == 1 and retained_df.count() == 3
    )
    workspace.release_checkpoints(retained_df, input_df)
    assert list_checkpoints() == checkpoints_before and input_df.count() == 3


def test_plan_size_estimates_stay_bounded_across_iterations(spark):
    state = spark.range(3)
    for _ in range(6):
        state = workspace.settle(state.join(state, "id").join(state, "id"))
    assert (
        int(str(state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 2**63
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read() is None
    table.replace(spark.range(2))

    def write_then_fail(output_dir):
        spark.range(9).write.parquet(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        PartStore(spark, str(tmp_path)).publish(write_then_fail)
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_change_log_is_consistent_across_compaction_and_replayed_batches(
    spark, tmp_path
):
    table = ChangeLogTable(
        spark,
        str(tmp_path),
        "key int, amount bigint",
        sum_by_key(["key"]),
        compact_every=3,
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        table.append(batch_id, spark.sql(f"SELECT 1 AS key, {10**batch_id}L AS amount"))
    assert table.read().collect() == [(1, 1111111)]
    assert sorted(row.amount for row in table.log().collect()) == [111, 111000, 1000000]
    assert table.merge(table.log(before=5)).collect() == [(1, 11111)]


def test_compaction_merges_runs_and_skipped_compaction_loses_no_data(spark, tmp_path):
    def open_table(merge):
        return ChangeLogTable(
            spark, str(tmp_path), "key int, amount bigint", merge, compact_every=2
        )

    compacting_table = open_table(sum_by_key(["key"]))
    for batch_id in range(11):
        # Omitting the merge function skips compaction, simulating a writer that fails just before compacting.
        writer = open_table(None) if batch_id in (3, 9) else compacting_table
        writer.append(batch_id, spark.sql(f"SELECT 1 AS key, {2**batch_id}L AS amount"))
        assert compacting_table.read().collect() == [(1, 2 ** (batch_id + 1) - 1)]
    assert sorted(row.amount for row in compacting_table.log().collect()) == [
        255,
        256,
        512,
        1024,
    ]
