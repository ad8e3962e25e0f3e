"""Test that approximate quantiles are within the guaranteed rank error of the exact quantiles."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from tests.support import timestamp_at, make_tick, collect_tuples, write_tables
from tickloom.plans.registry import all_plans

PLANS = all_plans()


@pytest.fixture(scope="module")
def rows(rough):
    """Return the `rough` ticker and send tables, each with an extra group large enough to trigger sketch compression."""
    rng = random.Random(6)
    base_send = {"topic": "busy", "par": "A", "sent_at": timestamp_at(0)}
    return {
        "ticker_history": rough["ticker_history"]
        + [make_tick(0, rng.expovariate(1), "busy") for _ in range(60_000)],
        "send_log": rough["send_log"]
        + [{**base_send, "latency_s": rng.expovariate(20)} for _ in range(60_000)],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, rows):
    return write_tables(tmp_path_factory.mktemp("estimates"), **rows)


def group_sorted_values(observations) -> dict[tuple, list[float]]:
    groups = defaultdict(list)
    for *key, value in observations:
        if None not in (*key, value) and math.isfinite(value):
            groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_within_rank_error(
    values: list[float], estimates: dict[float, float], relative_error: float
) -> None:
    tolerance = relative_error * len(values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_price_quantiles(spark, rows, data_dir):
    groups = group_sorted_values(
        (row["par"], row["fecha"], row["precio"]) for row in rows["ticker_history"]
    )
    actual = collect_tuples(PLANS["approx_price_quantiles"](spark, data_dir))
    assert len(actual) == len(groups)
    for pair, day, count, *estimates in actual:
        assert count == len(groups[pair, day])
        assert_within_rank_error(
            groups[pair, day], dict(zip((0.05, 0.5, 0.95), estimates)), 0.005
        )


def test_latency_quantiles(spark, rows, data_dir):
    groups = group_sorted_values(
        (
            row["topic"],
            row["sent_at"].replace(minute=0, second=0, microsecond=0),
            row["latency_s"],
        )
        for row in rows["send_log"]
        if row.get("send_error") is None
    )
    actual = collect_tuples(PLANS["approx_latency_quantiles"](spark, data_dir))
    assert len(actual) == len(groups)
    for topic, hour, count, max_latency, *estimates in actual:
        assert (count, max_latency) == (
            len(groups[topic, hour]),
            groups[topic, hour][-1],
        )
        assert_within_rank_error(
            groups[topic, hour], dict(zip((0.5, 0.95, 0.99), estimates)), 0.001
        )
