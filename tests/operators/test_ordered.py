"""Test that operators that split hot keys match a plain per-key window, join or loop."""

import itertools
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    make_df,
    collect_sorted_tuples,
    collect_tuples,
)
from tickloom.functions.clock import floor_to
from tickloom.operators.asof import asof_join
from tickloom.operators.blocks import BLOCK, with_time_frames
from tickloom.operators.components import find_component_roots
from tickloom.operators.quantiles import nearest_rank, compute_value_ranks
from tickloom.operators.timeline import Timeline, with_row_position
from tickloom.operators.versions import greatest_version
from tickloom.schemas import LONG, STRING, record

POINT_SCHEMA = record(key=STRING, at=LONG, value=LONG)

# Chunk widths covering one row per chunk, chunks smaller than a window frame, and all rows in one or two chunks.
WIDTHS = [1, 7, 100, 10**6]


def random_points(seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {"key": key, "at": ts, "value": rng.choice([None, 1, 1, 1, 2, 9])}
        for key, size in (("hot", 400), ("sparse", 30), ("single", 1), (None, 20))
        for ts in sorted(rng.sample(range(-300, 300), size))
    ]


@pytest.fixture(scope="module")
def points(spark):
    return make_df(spark, POINT_SCHEMA, random_points(1))


@pytest.fixture(scope="module")
def whole_key(spark):
    return Window.partitionBy("key").orderBy("at")


@pytest.mark.parametrize("width", WIDTHS)
def test_sliding_frames(points, whole_key, width):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window.rowsBetween(-9, 2)),
            "next": F.lead("at", 2).over(window),
        }

    result_df = Timeline.of(["key"], "at", width).sliding(
        points, build_columns, behind=9, ahead=2
    )
    assert_results_equal(result_df, points.withColumns(build_columns(whole_key)))


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("width", WIDTHS)
def test_running_totals(points, whole_key, width, include_current):
    result_df = Timeline.of(["key"], "at", width).running(
        points, {"total": (F.sum, F.col("value"))}, include_current
    )
    cumulative_window = whole_key.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    assert_results_equal(
        result_df, points.withColumn("total", F.sum("value").over(cumulative_window))
    )


def test_running_aggregates_carry_across_all_null_chunks(points, whole_key):
    value = F.col("value")
    aggregations = {
        "product": (F.product, 1 + value / 100),
        "least": (F.min, value * F.col("at")),
        "latest": (F.max, F.when(value > 1, F.struct("at", "value"))),
    }
    result_df = Timeline.of(["key"], "at", 3).running(points, aggregations)
    expected_df = points.withColumns(
        {
            name: agg_fn(column).over(whole_key)
            for name, (agg_fn, column) in aggregations.items()
        }
    )
    assert_results_equal(
        *(
            df.withColumn("latest", F.col("latest.at"))
            for df in (result_df, expected_df)
        )
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_consecutive_runs(points, width):
    expected = []
    for point in random_points(1):
        key, ts, value = point.values()
        if expected and expected[-1][:2] == [key, value] and ts - expected[-1][3] <= 3:
            expected[-1][3:] = ts, expected[-1][4] + 1
        else:
            expected.append([key, value, ts, ts, 1])
    runs_df = Timeline.of(["key"], "at", width).runs(
        points, {"size": (F.sum, F.lit(1))}, same=["value"], max_gap=3
    )
    actual = collect_tuples(
        runs_df.select("key", "value", "run_first", "run_last", "size")
    )
    assert len(actual) == len(expected) and set(actual) == set(map(tuple, expected))


@pytest.mark.parametrize("width", [7, 100])
def test_time_frames(points, whole_key, width):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rangeBetween(-20, 5))}

    result_df = with_time_frames(
        points, ["key"], "at", build_columns, width, behind=20, ahead=5
    )
    assert_results_equal(
        result_df.drop(BLOCK), points.withColumns(build_columns(whole_key))
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("width", [7, 10**6])
def test_asof_join(spark, points, width, forward):
    right_rows = random_points(2)[::9]

    def find_asof_match(point):
        times = [row["at"] for row in right_rows if row["key"] == point["key"]]
        if forward:
            return min((ts for ts in times if ts >= point["at"]), default=None)
        return max((ts for ts in times if ts <= point["at"]), default=None)

    right_df = make_df(spark, POINT_SCHEMA, right_rows).select(
        "key", F.col("at").alias("matched_at")
    )
    joined_df = asof_join(
        points, right_df, ["key"], F.col("at"), F.col("matched_at"), width, forward
    )
    expected = [
        {**point, "matched_at": find_asof_match(point)} for point in random_points(1)
    ]
    assert_results_equal(
        joined_df, make_df(spark, record(POINT_SCHEMA, matched_at=LONG), expected)
    )


@pytest.mark.parametrize("value", ["at", "value"])
def test_exact_quantiles(points, value):
    percentiles = (1, 50, 95, 100)
    expected = set()
    for key, group in itertools.groupby(random_points(1), lambda point: point["key"]):
        values = sorted(point[value] for point in group if point[value] is not None)
        expected.add(
            (
                key,
                *(
                    values[math.ceil(p * len(values) / 100) - 1] if values else None
                    for p in percentiles
                ),
            )
        )
    ranks_df = compute_value_ranks(points, ["key"], value, floor_to(value, 8))
    assert (
        set(
            collect_tuples(
                ranks_df.groupBy("key").agg(
                    *[nearest_rank(value, p) for p in percentiles]
                )
            )
        )
        == expected
    )


def test_greatest_version_keeps_entire_row_including_nulls(spark):
    versions = [
        {"key": "a", "at": 2, "value": None},
        {"key": "a", "at": 1, "value": 5},
        {"key": "a", "value": 9},
    ]
    assert collect_tuples(
        greatest_version(
            make_df(spark, POINT_SCHEMA, versions), ["key"], ["at", "value"]
        )
    ) == [("a", 2, None)]


def test_duplicate_rows_get_sequential_positions_across_tasks(spark):
    numbered_df = with_row_position(
        spark.range(0, 600_000, numPartitions=4).select(
            F.least("id", F.lit(2)).alias("n")
        )
    )
    position_ranges = collect_sorted_tuples(
        numbered_df.groupBy("n").agg(
            F.min("position"), F.max("position"), F.count_distinct("position")
        )
    )
    assert [size for *_, size in position_ranges] == [1, 1, 599_998]
    assert [(first, last) for _, first, last, _ in position_ranges] == [
        (0, 0),
        (1, 1),
        (2, 599_999),
    ]
    assert len(numbered_df.inputFiles()) > 1


def test_connected_components_of_long_chains_and_separate_graphs(spark):
    nodes = random.Random(4).sample(range(200), 200)
    chains = {"whole": [nodes], "cut": [nodes[:150], nodes[150:152], nodes[152:]]}
    edges = [
        (name, max(edge), min(edge))
        for name in chains
        for chain in chains[name]
        for edge in itertools.pairwise(chain)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "graph string, node int, parent int"), ["graph"]
    )
    expected = [
        (name, node, min(chain))
        for name in chains
        for chain in chains[name]
        for node in chain
        if node != min(chain)
    ]
    assert collect_sorted_tuples(roots_df) == sorted(expected)
