import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    candle,
    expected,
    make_df,
    timestamp_at,
    collect_sorted_tuples,
    make_tick,
    collect_tuples,
)
from tickloom.datasets import DATASETS
from tickloom.operators import candles, correlation, indicators, moves, reports
from tickloom.operators.blocks import SlidingWindows
from tickloom.operators.ranges import compare_ticks_to_ranges
from tickloom.schemas import KLINE_HISTORY, TICKER_HISTORY
from tickloom.sources.tables import read_table


def tick_history(spark, rows):
    return make_df(spark, TICKER_HISTORY, rows)


def candle_history(spark, rows):
    return make_df(spark, KLINE_HISTORY, rows)


def test_daily_volatility_uses_population_stddev_and_sliding_uses_sample_stddev(spark):
    history_df = tick_history(
        spark, [make_tick(1, 1.0), make_tick(2, 3.0), make_tick(3, None)]
    )
    daily_df = reports.daily_price_stats(reports.compute_daily_stats(history_df))
    assert collect_tuples(daily_df.select("volatilidad", "num_ticks")) == [(1.0, 3)]
    windows = collect_tuples(
        indicators.sliding_average(history_df).select("volatilidad_5m", "num_ticks")
    )
    assert windows == [(pytest.approx(2**0.5), 3)] * 10


def test_correlation_is_null_for_constant_column(spark):
    rows = [make_tick(n, 0.1, "flat", volumen=float(n)) for n in range(9)] + [
        make_tick(0, 1.0, "lone", volumen=1.0)
    ]
    rows += [make_tick(n, float(n), "opposed", volumen=-2.0 * n) for n in range(9)]
    result_df = reports.price_volume_correlation(
        reports.compute_daily_stats(tick_history(spark, rows))
    ).drop("fecha")
    assert collect_tuples(result_df) == [
        ("flat", None),
        ("lone", None),
        ("opposed", pytest.approx(-1)),
    ]


def test_reports_are_sorted(spark, rough_dir):
    ticks_df, candles_df = (
        read_table(spark, rough_dir, f"{name}_history").dropna() for name in DATASETS
    )
    daily_stats_df = reports.compute_daily_stats(ticks_df)
    cases = [
        (
            reports.daily_price_stats(daily_stats_df),
            lambda row: (row.par, -row.fecha.toordinal()),
        ),
        (reports.hourly_change(ticks_df), lambda row: (row.par, row.fecha, row.hora)),
        (reports.daily_volume(daily_stats_df), lambda row: -row.fecha.toordinal()),
        (
            reports.price_volume_correlation(daily_stats_df),
            lambda row: -row.fecha.toordinal(),
        ),
        (reports.busiest_candles(candles_df, limit=500), lambda row: -row.num_trades),
        (
            reports.compute_candle_moving_average(candles_df),
            lambda row: (row.par, row.tiempo),
        ),
    ]
    for report_df, sort_key in cases:
        keys = [sort_key(row) for row in report_df.collect()]
        assert len(set(keys)) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("chunk_rows", [3, 50])
def test_candle_moving_average_is_independent_of_chunk_size(
    spark, rough_dir, chunk_rows
):
    averages_df = reports.compute_candle_moving_average(
        read_table(spark, rough_dir, "kline_history"), chunk_rows=chunk_rows
    )
    assert_results_equal(averages_df, expected(rough_dir, "candle_sma20"))


def test_pane_aggregation_matches_native_sliding_window(spark, rough_dir):
    ticks_df = read_table(spark, rough_dir, "ticker_history").dropna(subset="par")
    expected_df = (
        ticks_df.groupBy(
            "par", F.window(F.timestamp_millis("timestamp"), "3 minutes", "20 seconds")
        )
        .agg(F.avg("precio").alias("sma_5m"), F.count("*").alias("num_ticks"))
        .select("par", F.col("window.end").alias("window_end"), "sma_5m", "num_ticks")
    )
    assert_results_equal(
        indicators.sliding_average(ticks_df, SlidingWindows(180_000, 20_000)).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(100, 30)


def test_rsi_treats_flat_market_as_oversold_and_ignores_open_candles(spark):
    rows = [candle(0, 5.0, open=5.0), candle(0, 9.0, open=5.0, cerrada=False)]
    result_df = indicators.sliding_strength(candle_history(spark, rows)).select(
        "rsi", "sobreventa", "band"
    )
    assert collect_tuples(result_df) == [(0.0, True, "blue")] * 14


@pytest.mark.parametrize("period", [2, 14])
def test_wilder_smoothing_matches_recurrence_across_many_blocks(spark, period):
    rng = random.Random(period)
    closes = (
        [100 + rng.uniform(-1, 1) for _ in range(1500)]
        + [100.0] * 900
        + [rng.uniform(1, 9) for _ in range(900)]
    )
    gains = [max(curr - prev, 0) for prev, curr in itertools.pairwise(closes)]
    expected_avg_gains = [statistics.fmean(gains[:period])]
    for gain in gains[period:]:
        expected_avg_gains.append(
            (expected_avg_gains[-1] * (period - 1) + gain) / period
        )
    history_df = candle_history(
        spark, [candle(3 * n, close) for n, close in enumerate(closes)]
    )
    result_df = (
        indicators.compute_wilder_rsi(history_df, period)
        .orderBy("open_time")
        .select("avg_gain")
    )
    assert [gain for (gain,) in collect_tuples(result_df)] == pytest.approx(
        expected_avg_gains, rel=1e-9, abs=0
    )


def test_trailing_stats_exclude_candle_exactly_24h_earlier(spark):
    rows = [
        candle(0, 9.0, volumen=1.0),
        candle(1, 2.0, volumen=2.0),
        candle(1440, 3.0),
        candle(5000, 4.0),
    ]
    result_df = (
        candles.compute_trailing_stats(candle_history(spark, rows))
        .orderBy("open_time")
        .drop("par", "open_time")
    )
    assert collect_tuples(result_df)[2:] == [
        (2, 3.0, 2.0, 2.0, 50.0),
        (1, 4.0, 4.0, 0.0, 0.0),
    ]


def test_gaps_are_detected_only_between_closed_candles(spark):
    closed_by_minute = {-9: False, -2: True, 0: None, 3: True, 8: False}
    rows = [
        candle(minute, cerrada=closed_by_minute[minute]) for minute in closed_by_minute
    ]
    assert collect_tuples(candles.find_candle_gaps(candle_history(spark, rows))) == [
        ("A", timestamp_at(-60), timestamp_at(180), 4, 1)
    ]


def test_alert_enrichment_has_no_lookahead(spark):
    alerts_df = tick_history(
        spark,
        [
            make_tick(second, cambio_pct=4.0)
            for second in (59.999, 60, 119.999, 999_999)
        ],
    )
    result_df = moves.enrich_alerts_with_candles(
        alerts_df, candle_history(spark, [candle(0, 2.0), candle(1, 4.0)])
    )
    assert collect_tuples(result_df.orderBy("timestamp").select("sma_20")) == [
        (None,),
        (2.0,),
        (2.0,),
        (3.0,),
    ]


def test_out_of_range_ticks_are_counted_once_for_any_bounds(spark):
    prices = [1.0, 2.0, 2.0, 3.0, 5.0]
    bounds = [None, 0.5, 2.0, 2.5, 5.0]
    ticks_df = tick_history(
        spark,
        [make_tick(59.999, price) for price in prices]
        + [make_tick(60, 9.0), make_tick(1, 9.0, "B")],
    )
    ranges = list(itertools.product(bounds, bounds))
    result_df = compare_ticks_to_ranges(
        candle_history(spark, [candle(0, low=low, high=high) for low, high in ranges]),
        ticks_df,
    )
    assert set(collect_tuples(result_df.drop("par", "open_time"))) == {
        (
            low,
            high,
            5,
            1.0,
            5.0,
            sum(price < (low or 0) or price > (high or 99) for price in prices),
        )
        for low, high in ranges
    }


@pytest.fixture(scope="module")
def sectors():
    """Return close prices for twelve pairs, correlated within three sectors, with gaps and spanning midnight."""
    rng = random.Random(5)
    sector_returns = [[rng.gauss(0, 0.01) for _ in range(120)] for _ in range(3)]
    closes = {}
    for pair_index in range(12):
        prices = itertools.accumulate(
            sector_returns[pair_index % 3],
            lambda price, ret: price * (1 + ret + rng.gauss(0, 0.002)),
            initial=1.0,
        )
        closes[f"P{pair_index:02}"] = {
            minute - 60: close
            for minute, close in enumerate(prices)
            if rng.random() < 0.9
        }
    return closes


@pytest.fixture(scope="module")
def sector_history(spark, sectors):
    return candle_history(
        spark,
        [
            candle(m, close, pair)
            for pair in sectors
            for m, close in sectors[pair].items()
        ],
    )


@pytest.mark.parametrize("bundle_size", [2, 512])
def test_correlations_are_independent_of_bundle_size(
    sectors, sector_history, bundle_size
):
    returns = {
        pair: {m: closes[m] / closes[m - 1] - 1 for m in closes if m - 1 in closes}
        for pair, closes in sectors.items()
    }
    expected_rows = []
    for a, b in itertools.combinations(returns, 2):
        common_minutes = returns[a].keys() & returns[b].keys()
        corr_matrix = np.corrcoef(
            [[returns[pair][minute] for minute in common_minutes] for pair in (a, b)]
        )
        expected_rows.append(
            (a, b, len(common_minutes), pytest.approx(corr_matrix[0, 1]))
        )
    assert (
        collect_sorted_tuples(
            correlation.compute_return_correlations(
                sector_history, bundle_size=bundle_size
            )
        )
        == expected_rows
    )


def test_finds_correlated_groups_across_bundles(sector_history):
    groups_df = correlation.find_correlated_groups(sector_history, bundle_size=2)
    days = (timestamp_at(-1).date(), timestamp_at(0).date())
    assert collect_sorted_tuples(groups_df) == [
        (day, f"P{n:02}", f"P{n % 3:02}", 4) for day in days for n in range(12)
    ]
