from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT_MS,
    assert_results_equal,
    list_data_files,
    make_df,
    timestamp_at,
    get_physical_plan,
    make_tick,
)
from tickloom.datasets import TICKS
from tickloom.schemas import INGESTED_TICKER, TICKER_HISTORY, SchemaMismatch
from tickloom.sinks.append import (
    Commit,
    abandoned_writes,
    append_once,
    read_parquet_or_empty,
)
from tickloom.sinks.history import append_batch, append_history
from tickloom.sinks.tables import read_validated
from tickloom.sources.catalog import register_history
from tickloom.sources.history import (
    HISTORY_PARTITION_COLS,
    OVERFLOW,
    DateRange,
    read_matching_partitions,
    read_history,
    read_pair_day,
)
from tickloom.sources.storage import Location
from tickloom.sources.tables import read_table

TICK_ROWS = [
    make_tick(second, par=pair)
    for pair in ("A/B", "007", "a b=%ñ")
    for second in (-1, 1, 2)
]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "ticker")


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, TICKER_HISTORY, TICK_ROWS)


def test_append_once_is_idempotent_per_commit_id(spark, rows, path):
    for commit in (
        Commit("query", 0),
        Commit("query", 0),
        Commit("other", 0),
        Commit("query", 0),
    ):
        append_once(rows, path, commit, HISTORY_PARTITION_COLS)
    assert_results_equal(
        read_parquet_or_empty(spark, path, TICKER_HISTORY), rows.union(rows)
    )


@pytest.mark.parametrize("moves_before_crash", [0, 1, 2])
def test_replay_recovers_from_crash_between_file_moves(
    spark, rows, path, monkeypatch, moves_before_crash
):
    append_once(rows, path, Commit("query", 0), HISTORY_PARTITION_COLS)
    allowed_moves = iter([True] * moves_before_crash)
    original_move = Location.move_to

    def failing_move(source, target):
        if not next(allowed_moves, False):
            raise OSError("planned crash")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(Location, "move_to", failing_move)
        append_once(rows, path, Commit("query", 1), HISTORY_PARTITION_COLS)
    assert len(abandoned_writes(spark, path)) == (0 if moves_before_crash else 1)
    append_once(rows, path, Commit("query", 1), HISTORY_PARTITION_COLS)
    assert_results_equal(
        read_parquet_or_empty(spark, path, TICKER_HISTORY), rows.union(rows)
    )


@pytest.mark.parametrize(
    ("published", "left_by_tasks"), [(0, 0), (2, 0), (2, 3), (7, 0)]
)
def test_replay_after_partial_commit_appends_only_missing_rows(
    spark, path, published, left_by_tasks
):
    ticks = [{"par": "undated"}, *TICK_ROWS]
    batch_df = make_df(
        spark,
        INGESTED_TICKER,
        [{**row, "partition_id": 0, "log_offset": n} for n, row in enumerate(ticks)],
    )
    previous_df = batch_df.withColumn("partition_id", F.lit(1).cast("long"))
    append_batch(previous_df, path, Commit("query", 0))

    # Simulate a kill during Spark's job commit: some files are published, others remain in a committed task's directory.
    Commit("query", 1).leave_receipt(Location(spark, path))
    task_dir = f"{path}/_temporary/0/task_202503010000_0001_m_000000"
    for output_dir, start_offset, count in (
        (path, 0, published),
        (task_dir, published, left_by_tasks),
    ):
        partial_df = batch_df.filter(
            F.col("log_offset").between(start_offset, start_offset + count - 1)
        )
        partial_df.write.mode("append").partitionBy(*HISTORY_PARTITION_COLS).parquet(
            output_dir
        )

    append_batch(batch_df, path, Commit("query", 1))
    assert_results_equal(
        read_parquet_or_empty(spark, path, INGESTED_TICKER), previous_df.union(batch_df)
    )


def test_failed_write_leaves_no_files(rows, path):
    with pytest.raises(SparkRuntimeException, match="planned failure"):
        append_history(
            rows.withColumn("low", F.raise_error("planned failure").cast("double")),
            path,
        )
    assert not list(Path(path).glob("*"))


def test_date_range_prunes_partitions(spark, rows, path):
    append_history(rows, path)
    today = timestamp_at(0).date()
    yesterday = timestamp_at(-1).date()
    for date_range, expected_count in (
        (DateRange(since=today), 6),
        (DateRange(until=yesterday), 3),
        (DateRange(yesterday, today), 9),
    ):
        result_df = read_history(spark, path, TICKS, date_range)
        assert (
            result_df.count() == expected_count
            and "PartitionFilters: [isnotnull(fecha" in get_physical_plan(result_df)
        )


def test_history_files_are_sorted_by_timestamp(spark, rough_dir, path):
    append_history(read_table(spark, rough_dir, "ticker_history").dropna(), path)
    for file in list_data_files(path):
        timestamps = pq.ParquetFile(file).read(["timestamp"])["timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("pair", ["A/B", "007", "a b=%ñ"])
def test_read_pair_day_scans_single_partition(spark, rows, path, pair):
    append_history(rows, path)
    result_df = read_pair_day(spark, path, TICKER_HISTORY, pair, timestamp_at(0).date())
    assert_results_equal(
        result_df,
        rows.filter((F.col("par") == pair) & (F.col("timestamp") > MIDNIGHT_MS)),
    )
    assert len(result_df.inputFiles()) == 1
    assert read_pair_day(
        spark, path, TICKER_HISTORY, pair, timestamp_at(86_400).date()
    ).isEmpty()


def test_reregistering_discovers_new_partitions_and_drop_table_keeps_files(
    spark, rows, path
):
    assert register_history(spark, "registered", path, TICKER_HISTORY).isEmpty()
    append_history(rows, path)
    for _ in range(2):
        assert_results_equal(
            register_history(spark, "registered", path, TICKER_HISTORY), rows
        )
    assert spark.sql("SHOW PARTITIONS registered").count() == 6
    spark.sql("DROP TABLE registered")
    assert len(list_data_files(path)) == 6


def test_schema_validation_reports_all_mismatches(spark, rows, path):
    rows.drop("low").withColumn("precio", F.lit("1")).write.parquet(path)
    with pytest.raises(
        SchemaMismatch, match="precio is string, expected double; low is missing"
    ):
        read_validated(spark, path, TICKER_HISTORY)


def test_replay_reads_only_partitions_matching_batch(spark, rows, path):
    append_history(rows, path)
    batch_df = make_df(
        spark,
        TICKER_HISTORY,
        [make_tick(5, par="A/B"), make_tick(5, par="new"), {"par": "007"}],
    )
    assert (
        len(
            read_matching_partitions(
                batch_df, path, TICKER_HISTORY, *HISTORY_PARTITION_COLS
            ).inputFiles()
        )
        == 1
    )
    assert (
        len(
            read_matching_partitions(batch_df, path, TICKER_HISTORY, "par").inputFiles()
        )
        == 4
    )


def test_append_history_does_not_move_files_from_python(rows, path, monkeypatch):
    monkeypatch.delattr(Location, "move_to")
    append_history(rows, path)
    assert len(list_data_files(path)) == 6


def test_pairs_invalid_as_partition_values_round_trip_through_all_readers(spark, path):
    pairs = [
        "L" * 300,
        "/" * 84,
        "A\0",
        OVERFLOW,
        "__HIVE_DEFAULT_PARTITION__",
        "B" * 251,
    ]
    ticks_df = make_df(
        spark, TICKER_HISTORY, [make_tick(0, par=pair) for pair in (*pairs, None)]
    )
    append_history(ticks_df, path)
    assert_results_equal(
        read_history(spark, path, TICKS).select(*ticks_df.columns), ticks_df
    )
    assert_results_equal(
        register_history(spark, "overflowing", path, TICKER_HISTORY), ticks_df
    )
    assert spark.read.parquet(path).count() == spark.table("overflowing").count() == 7
    for pair in pairs:
        assert_results_equal(
            read_pair_day(spark, path, TICKER_HISTORY, pair, timestamp_at(0).date()),
            ticks_df.filter(ticks_df.par == pair),
        )


def test_single_numeric_pair_is_read_as_string(spark, path):
    append_history(make_df(spark, TICKER_HISTORY, [make_tick(0, par="007")]), path)
    assert read_history(spark, path, TICKS).first().par == "007"
