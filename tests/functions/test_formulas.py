import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, make_metric_samples, collect_tuples
from tickloom.functions import labels, market, moments
from tickloom.functions.bands import RSI_THRESHOLDS
from tickloom.functions.parsing import decimal_number
from tickloom.schemas import DOUBLE, METRIC_SAMPLE, STRING, record


def eval_for_values(spark, data_type, values, column_fn):
    df = make_df(spark, record(x=data_type), [{"x": value} for value in values])
    return [value for (value,) in collect_tuples(df.select(column_fn(F.col("x"))))]


def test_pump_or_dump_excludes_exactly_three_percent(spark):
    changes = [3.0, -3.0, 3.0001, -3.0001, None]
    assert eval_for_values(spark, DOUBLE, changes, market.is_pump_or_dump) == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_sharp_move_ignores_floating_point_error(spark):
    assert eval_for_values(
        spark, DOUBLE, [(1.03 - 1) * 100, -3.000001], market.is_sharp_move
    ) == [False, True]


def test_colour_band_lower_bound_is_inclusive(spark):
    values = [None, -1.0, 29.99, 30.0, 70.0]
    assert eval_for_values(spark, DOUBLE, values, RSI_THRESHOLDS.colour) == [
        None,
        "blue",
        "blue",
        "yellow",
        "red",
    ]


def test_decimal_number_parses_only_decimal_strings(spark):
    valid = {"1.50": 1.5, "-.5": -0.5, "+2e3": 2000.0, "7.": 7.0}
    invalid = ["", "n/a", "1,5", "NaN", "Infinity", "1d", " 1", "1\n", "0x1p3"]
    assert eval_for_values(spark, STRING, [*valid, *invalid], decimal_number) == [
        *valid.values(),
        *[None] * 9,
    ]


def test_merging_price_summaries_is_numerically_stable(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(7), 10_000 + rng.uniform(0, 0.001)) for _ in range(500)] + [
        (9, None)
    ]
    partial_df = (
        spark.createDataFrame(rows, "part int, precio double")
        .groupBy("part")
        .agg(*moments.summarise_prices())
    )
    merged_df = partial_df.agg(*moments.merge_price_summaries())
    prices = [price for _, price in rows[:-1]]
    expected = (
        statistics.fmean(prices),
        statistics.pstdev(prices),
        statistics.stdev(prices),
    )
    actual = merged_df.select(
        "mean", moments.population_stddev(), moments.sample_stddev()
    ).first()
    assert tuple(actual) == pytest.approx(expected, rel=1e-7)


def test_series_name_ignores_label_order_and_empty_labels(spark):
    rows = [
        *make_metric_samples("m", {0: 1}, b="2", a1="é", a="1"),
        *make_metric_samples("m", {0: 1}, a="1", gone="", a1="é", unset=None, b="2"),
        *make_metric_samples("m", {0: 1}),
    ]
    names_df = make_df(spark, METRIC_SAMPLE, rows).select(
        labels.series_name(), labels.render("{a}/{gone}!")
    )
    assert collect_tuples(names_df) == [
        ("a=1,a1=é,b=2", "1/!"),
        ("a=1,a1=é,b=2", "1/!"),
        ("", "/!"),
    ]


def test_label_regex_requires_full_match(spark):
    devices = ["lo", "docker0", "lowpan0", "br-docker1", "Lo", "lo\n", ""]
    df = make_df(
        spark,
        METRIC_SAMPLE,
        [
            row
            for name in devices
            for row in make_metric_samples("m", {0: 1}, device=name)
        ],
    )
    matched_df = df.filter(labels.label_matches("device", "lo|docker.*")).select(
        labels.label("device")
    )
    assert collect_tuples(matched_df) == [("lo",), ("docker0",)]
