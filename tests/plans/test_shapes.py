"""Regression tests for the physical plan properties that affect scalability."""

import re

import pytest

from tests.support import get_physical_plan
from tickloom.plans.registry import all_plans

PLANS = all_plans()

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

# Maximum (table scans, shuffles) allowed for each plan.
BUDGETS = {
    "daily_price_stats": (1, 2),
    "hourly_change": (1, 2),
    "latest_pump_dump_events": (1, 0),
    "busiest_candles": (1, 0),
    "candle_sma20": (1, 1),
    "consumer_lag": (3, 7),
    "sma_5m_backfill": (1, 2),
    "rsi_bands": (1, 2),
    "tick_changes": (1, 3),
    "candle_rollup": (1, 2),
    "candles_filled_from_ticks": (2, 3),
    "rolling_24h_stats": (1, 2),
    "rsi_wilder": (1, 6),
    "alerts_with_indicators": (2, 8),
    "send_counters": (1, 4),
    "ingest_delay_stats": (1, 5),
    "microbatch_health": (1, 6),
    "feed_hourly_outcomes": (1, 1),
    "message_rate": (1, 2),
    "histogram_p95": (1, 2),
    "host_disk_used": (1, 1),
    "metric_resample": (1, 1),
    "send_latency_histogram": (1, 1),
}


@pytest.fixture(scope="module")
def planned(spark, rough_dir):
    """Return a function that explains a named plan, with AQE disabled so that reused exchanges are visible."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name, mode="formatted": get_physical_plan(
        PLANS[name](session, rough_dir), mode
    )


@pytest.mark.parametrize("name", BUDGETS)
def test_plan_stays_within_scan_shuffle_and_codegen_limits(planned, name):
    operators = re.findall(r"^\(\d+\) (\w+)", planned(name), re.MULTILINE)
    max_scans, max_shuffles = BUDGETS[name]
    assert (
        0 < operators.count("Scan") <= max_scans
        and operators.count("Exchange") <= max_shuffles
    )
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", planned(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "latest_pump_dump_events",
            "Or(GreaterThan(cambio_pct,3.0),LessThan(cambio_pct,-3.0))",
        ),
        ("busiest_candles", "EqualTo(cerrada,true)"),
        ("rsi_wilder", "EqualTo(intervalo,1m)"),
        ("message_rate", "EqualTo(metric,producer_mensajes_total)"),
        ("send_latency_histogram", "IsNull(send_error)"),
    ],
)
def test_predicate_is_pushed_down_to_scan(planned, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", planned(name))[0]


def test_scan_prunes_unused_columns(planned):
    assert "ReadSchema: struct<par:string,precio:double,fecha:date>" in planned(
        "daily_price_stats"
    )


def test_json_is_parsed_once_per_row(planned):
    assert planned("feed_hourly_outcomes").count("parseJson") == 1
    assert planned("topic_decode_report").count("from_json") == 2
