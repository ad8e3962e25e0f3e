"""Boundary-case tests for plans, with hand-computed expected results."""

import pytest

from tests.support import (
    MIDNIGHT_MS,
    as_message,
    candle,
    timestamp_at,
    collect_sorted_tuples,
    make_tick,
    make_topic_record,
    write_tables,
)
from tickloom.plans.registry import all_plans


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(name: str, columns: str, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            all_plans()[name](spark, write_tables(tmp_path, **tables)).select(
                *columns.split()
            )
        )

    return run_plan


def at(minute: float) -> int:
    return MIDNIGHT_MS + round(minute * 60_000)


def test_candle_rollup(result):
    candles = [
        candle(0, 2.0, high=9.0),
        *(candle(m, 3.0 + m, open=1.0, high=4.0, volumen=1.5) for m in range(1, 6)),
    ]
    columns = "intervalo open_time open high close volumen num_candles complete"
    assert result(
        "candle_rollup", columns, kline_history=[*candles, candles[2], candle(6, 0.0)]
    ) == [
        ("1d", at(0), None, 9.0, 8.0, 7.5, 6, False),
        ("1h", at(0), None, 9.0, 8.0, 7.5, 6, False),
        ("5m", at(0), None, 9.0, 7.0, 6.0, 5, True),
        ("5m", at(5), 1.0, 4.0, 8.0, 1.5, 1, False),
    ]


def test_sma_crossovers_ignore_close_equal_to_sma(result):
    closes = [10.0] * 19 + [29.0, 11.0, 2.0, 2.0, 50.0]
    candles = [candle(minute * 100, close) for minute, close in enumerate(closes)]
    assert result(
        "sma_crossovers", "open_time sma_20 direction", kline_history=candles
    ) == [
        (at(2100), pytest.approx(212 / 20), "down"),
        (at(2300), pytest.approx(244 / 20), "up"),
    ]


def test_window_pump_dump_excludes_window_end_and_exactly_three_percent(result):
    ticks = [make_tick(0, 100.0, pair) for pair in "ABC"]
    ticks += [
        make_tick(299.999, 96.0, "A"),
        make_tick(300, 200.0, "B"),
        make_tick(10, 103.0, "C"),
    ]
    actual = result(
        "window_pump_dump",
        "par window_start change_pct tipo num_ticks",
        ticker_history=ticks,
    )
    assert actual == [("A", timestamp_at(0), -4.0, "dump", 2)]


def test_pump_dump_episodes(result):
    changes = {
        0: 4.0,
        1: None,
        300: 5.0,
        301: 5.0,
        601.001: 3.5,
        602: -6.0,
        603: -3.0,
        604: -3.5,
    }
    ticks = [make_tick(second, cambio_pct=change) for second, change in changes.items()]
    actual = result(
        "pump_dump_episodes",
        "start_ms end_ms peak_ms tipo num_ticks peak_pct",
        ticker_history=ticks,
    )
    assert [
        (*(time - MIDNIGHT_MS for time in row[:3]), *row[3:]) for row in actual
    ] == [
        (0, 301_000, 300_000, "pump", 3, 5.0),
        (601_001, 601_001, 601_001, "pump", 1, 3.5),
        (602_000, 602_000, 602_000, "dump", 1, -6.0),
        (604_000, 604_000, 604_000, "dump", 1, -3.5),
    ]


def test_pump_volume_confirmation_requires_higher_volume_and_exact_baseline_candle(
    result,
):
    close_and_volume = {
        -5: (100.0, 50.0),
        0: (100.0, 3.0),
        1: (100.0, 1.0),
        5: (104.0, 2.0),
        6: (90.0, 2.5),
        7: (1.0, 9.0),
    }
    candles = [
        candle(minute, close, volumen=volume)
        for minute, (close, volume) in close_and_volume.items()
    ]
    columns = "open_time change_pct volume_during volume_before confirmed"
    actual = result("pump_volume_confirmation", columns, kline_history=candles)
    assert actual == [(at(5), 4.0, 3.0, 3.0, False), (at(6), -10.0, 4.5, 4.0, True)]


def test_latest_quotes_take_all_fields_from_same_tick(result):
    ticks = [
        make_tick(0, 5.0, volumen=7.0),
        make_tick(1, 9.0, ts_iso="a"),
        make_tick(1, 6.0, ts_iso="b"),
        make_tick(9, 0.0),
    ]
    ticks.append(make_tick(3, par="B"))
    actual = result("latest_quotes", "par precio volumen age_ms", ticker_history=ticks)
    assert actual == [("A", 6.0, None, 2000), ("B", 1.0, None, 0)]


def test_topic_offset_gaps(result):
    records = [
        make_topic_record(offset, None, appended_s=-n)
        for n, offset in enumerate((7, 8, 10, 2**33))
    ]
    columns = "dataset first_missing last_missing lost before_at after_at"
    actual = result(
        "topic_offset_gaps",
        columns,
        kline_topic=[*records, make_topic_record(9, None, partition=1)],
    )
    assert actual == [
        ("kline", 9, 9, 1, timestamp_at(-1), timestamp_at(-2)),
        ("kline", 11, 2**33 - 1, 2**33 - 11, timestamp_at(-2), timestamp_at(-3)),
    ]


def test_missed_pump_dump_alerts(result):
    prices = [
        (103.0, 0.0),
        (104.0, 0.0),
        (110.0, None),
        (120.0, 0.5),
        (50.0, 0.0),
        (0.0, 0.0),
    ]
    ticks = [
        make_tick(second, price, open=100.0, cambio_pct=change)
        for second, (price, change) in enumerate(prices)
    ]
    columns = "tipo missed_alerts first_timestamp max_variacion_abs"
    actual = result("missed_pump_dump_alerts", columns, ticker_history=ticks)
    assert actual == [
        ("dump", 1, MIDNIGHT_MS + 4000, 50.0),
        ("pump", 2, MIDNIGHT_MS + 1000, 10.0),
    ]


def test_rsi_extreme_spells_are_split_by_windows_containing_both_candles(result):
    candles = [candle(0, 2.0, open=1.0), candle(4, 1.0, open=2.0)]
    actual = result(
        "rsi_extreme_spells",
        "zone first_window_start last_window_start num_windows",
        kline_history=candles,
    )
    assert actual == [
        ("overbought", timestamp_at(-720), timestamp_at(-540), 4),
        ("oversold", timestamp_at(120), timestamp_at(300), 4),
    ]


def test_rsi_signal_backtest(result):
    """Flat candles give an RSI of 0 from the 14th candle on. After the gap, RSI needs another 14-candle warm-up."""
    prices_by_minute = {m: (10.0, 10.0) for m in range(14)} | {
        14: (10.0, 8.0),
        15: (8.0, 20.0),
    }
    prices_by_minute |= {m: (40.0, 40.0) for m in range(1430, 1444)} | {
        3000: (10.0, 30.0)
    }
    candles = [
        candle(minute, close, open=open_price)
        for minute, (open_price, close) in prices_by_minute.items()
    ]
    columns = (
        "entry_time exit_time entry_price exit_price still_open lowest_close equity"
    )
    assert result("rsi_signal_backtest", columns, kline_history=candles) == [
        (at(13), at(15), 10.0, 20.0, False, 8.0, 2.0),
        (at(1443), at(3000), 40.0, 30.0, True, 30.0, 1.5),
    ]


def test_monitored_ingest_reports_separate_series_per_instance(result):
    ticks = [(0, 3.0), (2, 3.5), (4, None), (1, -4.0)]
    records = [
        make_topic_record(0, as_message(make_tick(0, cambio_pct=change)), partition)
        for partition, change in ticks
    ]
    count_columns = (
        "stored_rows registros alertas_pump alertas_dump microbatches timed_batches"
    )
    columns = f"instance job par {count_columns} batch_seconds"
    actual = result(
        "monitored_ticker_ingest",
        columns,
        ticker_topic=[*records, make_topic_record(1, None)],
    )
    assert [row[:-1] for row in actual] == [
        ("streaming-a:8001", "streaming", "A", 3, 3, 1, 0, 1, 1),
        ("streaming-b:8001", "streaming", "A", 1, 1, 0, 1, 1, 1),
    ]
    assert all(row[-1] > 0 for row in actual)
