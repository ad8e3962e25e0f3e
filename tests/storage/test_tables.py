from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    make_df,
    collect_sorted_tuples,
    collect_tuples,
)
from tickloom.operators.stretches import Stretches
from tickloom.schemas import DOUBLE, LONG, STRING, record
from tickloom.sinks import merges, tables
from tickloom.sinks.append import Commit

ALERT_COUNT_SCHEMA = record(
    par=STRING, tipo=STRING, start_ms=LONG, num_alerts=LONG, max_variacion_abs=DOUBLE
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def counts(spark, *start_times):
    return make_df(
        spark,
        ALERT_COUNT_SCHEMA,
        [{"start_ms": start_ms, "num_alerts": 1} for start_ms in start_times],
    )


def make_sliced_table(spark, path, slice_ms=10):
    return tables.SlicedTable(
        spark,
        path,
        ALERT_COUNT_SCHEMA,
        F.col("start_ms"),
        slice_ms,
        merge=merges.alert_counts,
    )


def totals(rows) -> list[tuple]:
    return collect_sorted_tuples(rows.select("start_ms", "num_alerts"))


def test_append_keeps_existing_files_and_merges_on_read(spark, path):
    table = make_sliced_table(spark, path)
    table.append(counts(spark, -1, 15, None), Commit("query", 0))
    initial_files = table.read().inputFiles()
    for _ in range(2):
        make_sliced_table(spark, path).append(
            counts(spark, 15, 16, 25), Commit("query", 1)
        )
    stored_df = tables.read_table_or_parquet(spark, path)
    assert (
        totals(table.read())
        == totals(stored_df)
        == [(None, 1), (-1, 1), (15, 2), (16, 1), (25, 1)]
    )
    assert set(initial_files) < set(stored_df.inputFiles())
    assert len(table.read(table.slices_in(Stretches([(0, 11)]))).inputFiles()) == 2


def test_revise_writes_only_delta_and_can_move_row_between_slices(spark, path):
    table = tables.RevisedTable(spark, path, ALERT_COUNT_SCHEMA, F.col("start_ms"), 10)
    table.revise(counts(spark), counts(spark, 1, 1, 2, None), Commit("query", 0))
    for _ in range(2):
        table.revise(table.rows(), counts(spark, 1, 1, 2, 30), Commit("query", 1))
    assert (
        totals(table.rows())
        == totals(tables.read_table_or_parquet(spark, path))
        == [(1, 1), (1, 1), (2, 1), (30, 1)]
    )
    assert list(map(totals, table.last_revision())) == [[(None, 1)], [(30, 1)]]


def test_opening_table_with_different_slice_size_fails(spark, path):
    make_sliced_table(spark, path).append(counts(spark, 1))
    with pytest.raises(ValueError, match="slices of 10 ms"):
        make_sliced_table(spark, path, slice_ms=20)


def test_commit_fails_on_concurrent_write_conflict(spark, path):
    def commit_concurrent_write() -> dict:
        tables.SnapshotTable(spark, path, ALERT_COUNT_SCHEMA).replace(
            counts(spark, 2), Commit("fast", 0)
        )
        return {}

    with pytest.raises(FileExistsError):
        tables.SnapshotTable(spark, path, ALERT_COUNT_SCHEMA).replace(
            counts(spark, 1), Commit("slow", 0), notes=commit_concurrent_write
        )
    assert totals(tables.read_table_or_parquet(spark, path)) == [(2, 1)]


def test_run_compacts_slices_reclaims_own_files_and_lists_orphans_from_previous_runs(
    spark, path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AT", 3)
    make_sliced_table(spark, path).append(counts(spark, 1, 11), Commit("query", 0))
    previous_run_files = list_data_files(path)
    table = make_sliced_table(spark, path)
    table.append(counts(spark, 1), Commit("query", 1))
    old_snapshot_df = table.read()
    for batch_id in range(2, 6):
        table.append(counts(spark, 1), Commit("query", batch_id))
    assert totals(old_snapshot_df) == [(1, 2), (11, 1)]

    table.reclaim()
    assert (
        len(table.read([0]).inputFiles())
        == len(list_data_files(path) - previous_run_files)
        == 2
    )
    assert (
        previous_run_files < list_data_files(path)
        and len(list(Path(path).glob("_manifests/*.json"))) == 2
    )
    assert [
        Path(folder).name for folder in tables.unreferenced_folders(spark, path)
    ] == ["slice=0"]
    assert totals(table.read()) == [(1, 6), (11, 1)]


def test_unreferenced_folders_raises_for_plain_parquet_directory(spark, path):
    counts(spark, 1).write.parquet(path)
    with pytest.raises(FileNotFoundError):
        tables.unreferenced_folders(spark, path)


def test_time_ranges_are_merged_and_capped_without_losing_coverage(spark):
    assert Stretches([(5, 9), (0, 3), (3, 4), (6, 7)]).ranges == [(0, 4), (5, 9)]
    intervals = Stretches((n * n, n * n + 1) for n in range(100))
    covered_times = {
        time
        for (time,) in collect_tuples(spark.range(10_000).filter(intervals.hold("id")))
    }
    assert (
        len(intervals.ranges) == 32
        and {n * n for n in range(100)} < covered_times
        and 99 * 99 - 1 not in covered_times
    )


def test_sparse_timestamps_keep_range_and_slice_counts_bounded(spark, path):
    sparse_df = spark.range(-3000, 3000).select((F.col("id") * 10**9).alias("at"))
    intervals = Stretches.of(sparse_df, "at")
    assert (
        len(intervals.ranges) <= 32
        and sparse_df.filter(intervals.hold("at")).count() == 6000
    )
    table = make_sliced_table(spark, path)
    table.append(counts(spark, *(10**15 + n * 10**9 for n in range(50))))
    assert table.slices() == [tables.OPEN_SLICE]
