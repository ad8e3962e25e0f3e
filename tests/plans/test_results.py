"""Verify that each plan with reference SQL matches the result of running that SQL in DuckDB."""

import json
from collections import Counter

import pytest

from tests.support import (
    as_message,
    assert_results_equal,
    expected,
    collect_tuples,
    write_tables,
)
from tickloom.plans.registry import all_plans
from tickloom.plans.sql import has_sql
from tickloom.schemas import TICKER

PLANS = all_plans()


@pytest.fixture(scope="module")
def folders(data_root, rough_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": str(data_root / "sf0.01"), "rough": rough_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def result(spark, folders, run_ahead):
    return run_ahead(
        test_plan_matches_its_sql,
        lambda name, data: PLANS[name](spark, folders[data]).toArrow(),
    )


@pytest.mark.parametrize("data", ["sample", "rough", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if has_sql(name)])
def test_plan_matches_its_sql(result, folders, name, data):
    actual = result(name=name, data=data)
    assert_results_equal(actual, expected(folders[data], name))
    assert (
        actual.num_rows or data != "rough"
    ), "the rough data no longer exercises this plan"


def test_republished_messages_match_stored_ticks(spark, rough, rough_dir):
    message_counts = Counter()
    for topic, key, value, *display_values in collect_tuples(
        PLANS["ticker_republish"](spark, rough_dir)
    ):
        message = json.loads(value)
        assert (topic, key, list(message)) == (
            "market.ticker",
            message["par"],
            TICKER.names,
        )
        assert display_values == [
            message[name] for name in ("timestamp", "precio", "ts_iso")
        ]
        message_counts[tuple(message.values())] += 1
    assert message_counts == Counter(
        tuple(as_message(row).values()) for row in rough["ticker_history"] if row["par"]
    )
