"""Test that each dashboard panel matches its full-history query filtered to the dashboard's time range."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT_MS,
    assert_results_equal,
    make_df,
    timestamp_at,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tickloom import metrics
from tickloom.functions.clock import MINUTE_MS
from tickloom.jobs import dashboards
from tickloom.operators.indicators import RSI_WINDOWS, SMA_WINDOWS
from tickloom.plans.registry import all_plans
from tickloom.plans.sql import load_sql
from tickloom.schemas import METRIC_SAMPLE
from tickloom.sources.tables import read_table, table_path
from tickloom.sources.topics import ParquetTopic

LATEST_SAMPLE_TS_SQL = "(SELECT make_timestamp(epoch_us(max(ts))) FROM metric_samples)"


def chart_sql(
    query_name: str,
    time_expr: str,
    value_expr: str,
    where: str = "true",
    series: str = "series",
) -> str:
    return f"SELECT {series} AS series, {time_expr} AS t, {value_expr} AS value FROM ({load_sql(query_name)}) WHERE {where}"


def samples_sql(metric: str, where: str = "true") -> str:
    return chart_sql(
        "clean_samples",
        "make_timestamp(us)",
        "value",
        f"metric = '{metric}' AND {where}",
    )


def p95_sql(histogram: str) -> str:
    return chart_sql("histogram_p95", "t", "p95", f"metric = '{histogram}_bucket'")


CHARTS = {
    "price_trend": chart_sql("price_trend_30m", "ts", "value"),
    "messages_per_s": chart_sql("message_rate", "t", "messages_per_s"),
    "container_cpu_pct": chart_sql("container_cpu_percent", "t", "cpu_pct"),
    "container_mb": chart_sql("memory_gauges", "ts", "value", "panel = 'container_mb'"),
    "network_bytes_per_s": chart_sql("host_network_io", "t", "bytes_per_s"),
}
SINGLE_VALUES = {
    "price_korusdx": samples_sql(metrics.PRICE, "labels['par'] = 'KORUSDX'"),
    "price_velusdx": samples_sql(metrics.PRICE, "labels['par'] = 'VELUSDX'"),
    "pump_dump_alerts": chart_sql("pump_dump_increase", "t", "increase"),
    "volume_24h": samples_sql(metrics.VOLUME_24H),
    "send_latency_p95": p95_sql(metrics.SEND_LATENCY),
    "host_cpu_pct": chart_sql(
        "host_cpu_busy", "t", "busy_pct", series="'instance=' || instance"
    ),
    "host_free_gb": chart_sql("memory_gauges", "ts", "value", "panel = 'host_free_gb'"),
    "disk_used_pct": chart_sql("host_disk_used", "t", "used_pct"),
    "batches_total": samples_sql(metrics.BATCHES),
    "batch_duration_p95": p95_sql(metrics.BATCH_DURATION),
    "socket_errors": samples_sql(metrics.SOCKET_ERRORS),
}


@pytest.fixture(scope="module")
def served(spark, data_root):
    """Return both refreshed dashboards, keyed by their time range in minutes."""
    plan_names = {30: "market_dashboard_refresh", 60: "infra_dashboard_refresh"}
    return {
        minutes: all_plans()[name](spark, str(data_root / "sf0.01"))
        for minutes, name in plan_names.items()
    }


@pytest.fixture(scope="module")
def spans(served):
    return {
        panel: minutes
        for minutes, df in served.items()
        for (panel,) in collect_tuples(df.select("panel").distinct())
    }


def test_each_dashboard_has_nine_panels(spans):
    assert sorted(spans.values()) == [30] * 9 + [60] * 9


@pytest.mark.parametrize("panel", CHARTS | SINGLE_VALUES)
def test_metric_panel_matches_reference_sql(served, spans, data_root, panel):
    time_filter = f"t BETWEEN {LATEST_SAMPLE_TS_SQL} - INTERVAL {spans[panel]} MINUTE AND {LATEST_SAMPLE_TS_SQL}"
    expected_sql = (
        f"SELECT * FROM ({(CHARTS | SINGLE_VALUES)[panel]}) WHERE {time_filter}"
    )
    if panel in SINGLE_VALUES:
        expected_sql += " QUALIFY t = max(t) OVER (PARTITION BY series)"
    actual_df = (
        served[spans[panel]]
        .filter(F.col("panel") == panel)
        .dropna(subset="t")
        .select("series", "t", "value")
    )
    assert_results_equal(actual_df, run_sql(data_root / "sf0.01", expected_sql))


def market(spark, data_dir, now=None):
    topics = tuple(
        ParquetTopic(table_path(data_dir, name))
        for name in ("ticker_topic", "kline_topic")
    )
    return dashboards.refresh_market(
        read_table(spark, data_dir, "metric_samples"), topics, now
    )


def test_indicators_from_inactive_topics_are_stale(served):
    stale_by_panel = dict(
        collect_tuples(served[30].select("panel", "stale").distinct())
    )
    assert (
        stale_by_panel["sma_5m"]
        and stale_by_panel["rsi_14"]
        and not stale_by_panel["price_trend"]
    )


def test_stale_source_reports_last_sample_timestamp(spark):
    month_s = 30 * 24 * 3600
    samples = [
        (metrics.BATCHES, 0),
        *((metrics.SOCKET_ERRORS, second) for second in (-2 * month_s, -month_s, 60)),
    ]
    rows = [
        {"metric": metric, "labels": {}, "ts": timestamp_at(second), "value": 1.0}
        for metric, second in samples
    ]
    dashboard_df = dashboards.refresh_infrastructure(
        make_df(spark, METRIC_SAMPLE, rows), timestamp_at(0)
    )
    status_df = dashboard_df.dropna(subset="as_of").select(
        "panel", F.unix_millis("as_of") - MIDNIGHT_MS, "stale"
    )
    assert sorted(collect_tuples(status_df)) == [
        ("batches_total", 0, False),
        ("socket_errors", -1000 * month_s, True),
    ]


def test_refresh_pushes_time_filter_down_to_every_scan(spark, rough_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    filters = re.findall(
        r"PushedFilters: .*", get_physical_plan(market(session, rough_dir))
    )
    assert len(filters) >= 9 and all(
        re.search(r"GreaterThanOrEqual\((ts|appended_at),", pushed)
        for pushed in filters
    )


@pytest.mark.parametrize("second", [-900, -845.5, 1200])
def test_indicator_panels_end_with_partial_window(spark, rough_dir, second):
    dashboard_df = market(spark, rough_dir, timestamp_at(second))
    now_ms = MIDNIGHT_MS + int(second * 1000)
    source_filter = (
        f"""WHERE par IN ('KORUSDX', 'VELUSDX') AND "timestamp" <= {now_ms}"""
    )
    for panel, source, indicator, value_col, windows in (
        ("sma_5m", "ticks", "sliding_average", "sma_5m", SMA_WINDOWS),
        ("rsi_14", "candles", "sliding_strength", "rsi", RSI_WINDOWS),
    ):
        end_ms = f"epoch_ms(window_start) + {windows.size_ms}"
        time_filter = f"{end_ms} BETWEEN {now_ms - 30 * MINUTE_MS} AND {now_ms + windows.slide_ms}"
        panel_sql = chart_sql(
            indicator,
            f"epoch_ms({end_ms})",
            value_col,
            time_filter,
            series="'par=' || par",
        )
        expected = run_sql(
            rough_dir,
            f"WITH {source} AS (FROM ({load_sql(f'topic_{source}')}) {source_filter}) {panel_sql}",
        )
        assert expected.num_rows
        assert_results_equal(
            dashboard_df.filter(F.col("panel") == panel).select("series", "t", "value"),
            expected,
        )
