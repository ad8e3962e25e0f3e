import itertools

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_message,
    assert_results_equal,
    list_data_files,
    expected,
    make_df,
    timestamp_at,
    run_sql,
    make_metric_samples,
    collect_sorted_tuples,
    make_tick,
    make_topic_record,
    collect_tuples,
    write_tables,
)
from tickloom.datasets import CANDLES, DATASETS, TICKS
from tickloom.jobs import maintenance
from tickloom.jobs.feed import reprocess_frames
from tickloom.jobs.reports import check_quality, write_reports
from tickloom.operators.versions import greatest_version
from tickloom.plans.sql import load_sql
from tickloom.schemas import METRIC_SAMPLE, TICKER_HISTORY, TOPIC_RECORD
from tickloom.sinks.history import append_history
from tickloom.sinks.tables import read_table_or_parquet
from tickloom.sources.catalog import register_history
from tickloom.sources.history import DateRange, read_history, read_pair_day
from tickloom.sources.storage import Location
from tickloom.sources.tables import read_table, table_path
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.ingest import TickerIngest


@pytest.fixture
def history(spark, tmp_path) -> str:
    """Write a history with a duplicate tick yesterday, plus a corrected tick and a tick with no pair today."""
    today = [
        make_tick(0, 9.0, "A/ %", ts_iso="a"),
        *[make_tick(0, 2.0, "A/ %", ts_iso="b")] * 2,
        make_tick(1, par=""),
    ]
    append_history(
        make_df(
            spark, TICKER_HISTORY, [make_tick(-1, 5.0), make_tick(-1, 5.0), *today]
        ),
        str(tmp_path / "ticker"),
    )
    return str(tmp_path / "ticker")


def compact(
    spark, history_path: str, date_range: DateRange = DateRange()
) -> list[float]:
    maintenance.compact_history(
        spark, history_path, TICKS, f"{history_path}_keyless", date_range
    )
    return prices(spark.read.parquet(history_path))


def prices(ticks_df) -> list[float]:
    return [price for (price,) in collect_sorted_tuples(ticks_df.select("precio"))]


def test_compaction_is_idempotent(spark, history):
    assert compact(spark, history) == compact(spark, history) == [2.0, 5.0]
    assert collect_tuples(
        read_table_or_parquet(spark, f"{history}_keyless").select("par", "precio")
    ) == [(None, 1.0)]


def test_compaction_skips_partitions_outside_date_range(spark, history):
    yesterday_files = list_data_files(f"{history}/par=A")
    assert compact(spark, history, DateRange(since=timestamp_at(0).date())) == [
        2.0,
        5.0,
        5.0,
    ]
    assert list_data_files(f"{history}/par=A") == yesterday_files


def test_compaction_is_not_published_on_row_count_mismatch(spark, history, monkeypatch):
    files_before = list_data_files(history)
    monkeypatch.setattr(
        maintenance,
        "greatest_version",
        lambda *args, **kwargs: greatest_version(*args, **kwargs).limit(0),
    )
    with pytest.raises(
        maintenance.RowCountMismatchError, match="kept 0, removed 0, quarantined 1 of 6"
    ):
        compact(spark, history)
    assert list_data_files(history) == files_before


@pytest.mark.parametrize("moves_before_stop", [0, 2])
def test_readers_stay_consistent_across_ingest_interrupted_compaction_and_backfill(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    history = str(tmp_path / "ticker")
    topic = ParquetTopic(str(tmp_path / "topic"))
    long_pair = "L" * 300
    offsets = itertools.count()
    allowed_moves = iter([True] * moves_before_stop)
    original_move = Location.move_to

    def make_records(*ticks):
        return make_df(
            spark,
            TOPIC_RECORD,
            [make_topic_record(next(offsets), as_message(row)) for row in ticks],
        )

    def ingest(*ticks) -> None:
        topic.publish(make_records(*ticks))
        TickerIngest(spark, str(tmp_path), str(tmp_path / "checkpoint")).run(
            topic.stream(spark)
        )

    def read_and_verify_prices() -> list[float]:
        pair_dfs = (
            read_pair_day(spark, history, TICKER_HISTORY, pair, timestamp_at(0).date())
            for pair in ("A", "B", long_pair)
        )
        catalog_df = register_history(
            spark, f"maintained_{moves_before_stop}", history, TICKS.ingested
        )
        parquet_prices = prices(spark.read.parquet(history))
        assert (
            parquet_prices
            == prices(read_history(spark, history, TICKS))
            == prices(catalog_df)
        )
        assert parquet_prices == sorted(
            price for pair_df in pair_dfs for price in prices(pair_df)
        )
        return parquet_prices

    def failing_move(source, target):
        if not next(allowed_moves, False):
            raise OSError("planned stop")
        original_move(source, target)

    ingest(
        make_tick(1, 1.0),
        make_tick(1, 1.0),
        make_tick(2, 2.0, "B"),
        *[make_tick(3, 3.0, long_pair)] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned stop"):
        patch.setattr(Location, "move_to", failing_move)
        compact(spark, history)
    assert set(read_and_verify_prices()) == {1.0, 2.0, 3.0}
    assert compact(spark, history) == read_and_verify_prices() == [1.0, 2.0, 3.0]
    ingest(make_tick(4, 4.0))
    backfill_df = make_records(
        make_tick(3, 9.0, long_pair), make_tick(5, 5.0, long_pair)
    )
    maintenance.backfill_history(
        backfill_df, TICKS, history, str(tmp_path / "unusable")
    )
    assert read_and_verify_prices() == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_backfill_inserts_only_missing_ticks_and_is_idempotent(spark, tmp_path):
    history = str(tmp_path / "ticker")
    quarantine = str(tmp_path / "quarantine")
    append_history(
        make_df(spark, TICKER_HISTORY, [make_tick(0), make_tick(0, par="B")]), history
    )
    files_before = list_data_files(history)
    messages = [
        make_tick(0, 5.0, "B"),
        make_tick(1, 2.0, low=0.5),
        make_tick(1, 3.0),
        {"par": "A"},
    ]
    records_df = make_df(
        spark,
        TOPIC_RECORD,
        [make_topic_record(n, as_message(row)) for n, row in enumerate(messages)],
    )
    inserted_df = maintenance.backfill_history(records_df, TICKS, history, quarantine)
    assert collect_tuples(inserted_df.select("precio", "low")) == [(2.0, 0.5)]
    assert maintenance.backfill_history(
        records_df, TICKS, history, quarantine
    ).isEmpty()
    assert files_before < list_data_files(history)
    assert [file.parts[-3] for file in list_data_files(history) - files_before] == [
        "par=A"
    ]
    assert collect_tuples(
        read_table_or_parquet(spark, quarantine).select("log_offset", "reason")
    ) == [(3, "no_timestamp")]


def test_retention_rewrites_only_cutoff_day_partition(spark, tmp_path):
    day_s = 86_400
    store = maintenance.open_daily_sample_store(spark, str(tmp_path))
    store.replace(
        (),
        make_df(
            spark,
            METRIC_SAMPLE,
            make_metric_samples(
                "m", {-day_s: 1, 9.999: 2, 10: 3, day_s: 4, 15 * day_s + 10: 5}
            ),
        ),
    )
    later_day_files = store.read(store.slices()[-2:]).inputFiles()
    for _ in range(2):
        maintenance.expire_samples(store)
    store.reclaim()
    assert collect_sorted_tuples(store.read().select("value")) == [
        (3.0,),
        (4.0,),
        (5.0,),
    ]
    assert set(later_day_files) < set(store.read().inputFiles())
    assert (store.manifest().number, len(list_data_files(tmp_path))) == (2, 3)


def test_future_dated_sample_does_not_trigger_expiry(spark, tmp_path):
    store = maintenance.open_daily_sample_store(spark, str(tmp_path))
    store.replace(
        (), make_df(spark, METRIC_SAMPLE, make_metric_samples("m", {0: 1, 10**9: 2}))
    )
    maintenance.expire_samples(store, now=F.lit(timestamp_at(60)))
    assert store.read().count() == 2


def test_rerun_overwrites_reports(spark, data_root, rough_dir, tmp_path):
    for data_dir in (str(data_root / "sf0.001"), rough_dir):
        history_paths = [table_path(data_dir, f"{name}_history") for name in DATASETS]
        reports = write_reports(spark, *history_paths, str(tmp_path))
    assert len(reports) == 7
    for name in reports:
        assert_results_equal(
            spark.read.parquet(str(tmp_path / name)), expected(rough_dir, name)
        )


def test_invalid_rows_are_stored_with_violated_rules(spark, tmp_path):
    valid_tick = make_tick(0, 2.0, open=1.0, low=1.0, high=3.0, volumen=0.0)
    data_dir = write_tables(
        tmp_path / "in",
        ticker_history=[valid_tick, {**valid_tick, "precio": 0.0, "par": ""}],
    )
    check_quality(
        spark,
        *[table_path(data_dir, f"{name}_history") for name in DATASETS],
        str(tmp_path),
    )
    invalid_df = read_table_or_parquet(spark, str(tmp_path / "ticker"))
    assert collect_tuples(invalid_df.select("rules", "copies")) == [
        (["no_pair", "bad_price", "out_of_range"], 1)
    ]


def test_reprocessing_quarantines_only_target_dataset_events(
    spark, rough_dir, tmp_path
):
    reprocess_frames(
        read_table(spark, rough_dir, "feed_frames"), CANDLES, str(tmp_path)
    )
    expected_sql = f"SELECT frame_id, outcome AS reason FROM ({load_sql('frame_events')}) WHERE tipo = 'kline'"
    quarantined_df = read_table_or_parquet(
        spark, str(tmp_path / "quarantine" / "kline")
    ).select("frame_id", "reason")
    assert_results_equal(
        quarantined_df,
        run_sql(rough_dir, f"{expected_sql} AND outcome IN ('no_pair', 'bad_number')"),
    )
