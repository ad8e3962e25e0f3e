import dataclasses
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    EPOCH,
    MIDNIGHT_MS,
    assert_results_equal,
    make_df,
    timestamp_at,
    make_metric_samples,
    collect_sorted_tuples,
    collect_tuples,
)
from tickloom import metrics
from tickloom.functions.labels import label, series_name
from tickloom.operators import alerts, lag, scrapes, series
from tickloom.schemas import GROUP_COMMITS, LOG_OFFSETS, METRIC_SAMPLE
from tickloom.sources.scrapes import read_sample_text, write_sample_text


def make_samples_df(spark, *series_rows):
    return make_df(spark, METRIC_SAMPLE, [row for rows in series_rows for row in rows])


def seconds_since_midnight(t_us: int) -> float:
    return (t_us - MIDNIGHT_MS * 1000) / 1e6


COUNTER_STRATEGY = st.dictionaries(
    st.integers(-100, 100), st.integers(0, 9).map(float), max_size=25
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(COUNTER_STRATEGY, min_size=10, max_size=20))
def test_counter_growth_matches_brute_force(spark, counters):
    expected = []
    for (series_id, values), t in itertools.product(
        enumerate(counters), range(-105, 166, 15)
    ):
        window_times = sorted(second for second in values if t - 60 <= second <= t)
        value_pairs = [
            (values[prev], values[curr])
            for prev, curr in itertools.pairwise(window_times)
        ]
        if value_pairs:
            increase = sum(
                curr if curr < prev else curr - prev for prev, curr in value_pairs
            )
            expected.append(
                (
                    f"{series_id:02}",
                    t,
                    increase,
                    pytest.approx(increase / (window_times[-1] - window_times[0])),
                )
            )
    samples_df = make_samples_df(
        spark,
        *(
            make_metric_samples("m", values, n=f"{series_id:02}")
            for series_id, values in enumerate(counters)
        ),
    )
    actual = collect_sorted_tuples(
        series.compute_counter_growth(samples_df, 60, n=label("n"))
    )
    assert [
        (series_id, seconds_since_midnight(t), increase, rate)
        for series_id, t, increase, rate in actual
    ] == expected


@pytest.mark.parametrize(
    ("counts", "wanted"),
    [
        ({"0.1": 50, "0.5": 100, "+Inf": 100}, [pytest.approx(0.46)]),
        ({"0.1": 100, "0.5": 80, "+Inf": 90}, [pytest.approx(0.095)]),
        ({"2.5": 1, "10.0": 2, "+Inf": 100}, [10.0]),
        ({"0.1": 0, "+Inf": 0}, [None]),
        ({"0.1": 5, "0.5": 9}, []),
        ({"high": 5, "+Inf": 9}, []),
    ],
)
def test_histogram_quantile(spark, counts, wanted):
    buckets_df = make_samples_df(
        spark,
        *(
            make_metric_samples("m_bucket", {-300: 7, 0: 7 + n}, le=le)
            for le, n in counts.items()
        ),
    )
    estimates_df = series.histogram_quantile(
        buckets_df, 0.95, 300, series=series_name()
    ).select("value")
    assert [value for (value,) in collect_tuples(estimates_df)] == wanted


def test_gauge_is_forward_filled_until_updated_or_stale(spark):
    filled_df = series.forward_fill_gauge(
        make_samples_df(spark, make_metric_samples("m", {-20: 1, 15: 2})),
        45,
        series=series_name(),
    )
    actual = [
        (seconds_since_midnight(t), value)
        for _, t, value in collect_sorted_tuples(filled_df)
    ]
    assert actual == [(-15, 1), (0, 1), (15, 2), (30, 2), (45, 2)]


@pytest.fixture(scope="module")
def tight_memory(spark):
    """Return memory samples with two periods at 95% of the limit, lasting 165 and 180 seconds."""
    labels = {metrics.PROJECT_LABEL: metrics.OWN_PROJECT, "name": "worker"}
    usage = {second: 90 if second == 0 else 95 for second in range(-180, 196, 15)}
    limit_samples = make_metric_samples(
        metrics.CONTAINER_MEMORY_LIMIT, dict.fromkeys(usage, 100), **labels
    )
    return make_samples_df(
        spark,
        make_metric_samples(metrics.CONTAINER_MEMORY, usage, **labels),
        limit_samples,
    )


def test_alert_fires_once_breach_reaches_hold_duration(tight_memory):
    alerts_df = alerts.evaluate_rule(tight_memory, alerts.CONTAINER_MEMORY)
    assert collect_tuples(
        alerts_df.select("rule", "active_since", "fired_at", "description")
    ) == [
        (
            "container_memory",
            timestamp_at(15),
            timestamp_at(195),
            "worker ocupa 0.95 veces la memoria que tiene permitida.",
        )
    ]


@pytest.mark.parametrize(
    ("changes", "fired_at"), [({"hold_s": 50}, [-120, 75]), ({"threshold": 0.8}, [0])]
)
def test_rule_hold_duration_and_threshold_are_configurable(
    tight_memory, changes, fired_at
):
    alerts_df = alerts.evaluate_rule(
        tight_memory, dataclasses.replace(alerts.CONTAINER_MEMORY, **changes)
    )
    assert collect_sorted_tuples(alerts_df.select("fired_at")) == [
        (timestamp_at(second),) for second in fired_at
    ]


def test_consumer_lag_handles_rewinds_and_falls_back_to_earliest_offset(spark):
    topic = {"site_id": 1, "topic": "t"}
    polls = [
        {
            **topic,
            "partition_id": partition,
            "polled_at": timestamp_at(second),
            "begin_offset": 90,
            "end_offset": 100,
        }
        for partition in (0, 1)
        for second in (-15, 0, 90_000)
    ]
    commits = [
        {
            **topic,
            "group_name": "g",
            "partition_id": 0,
            "committed_at": timestamp_at(second),
            "committed_offset": offset,
        }
        for second, offset in ((0, 95), (0, 120), (5, 70), (6, None))
    ]
    input_dfs = make_df(spark, LOG_OFFSETS, polls), make_df(
        spark, GROUP_COMMITS, commits
    )
    result_df = lag.consumer_lag(*input_dfs).select("polled_at", "lag", "uncommitted")
    assert collect_sorted_tuples(result_df) == [
        (timestamp_at(0), 10, 1),
        (timestamp_at(90_000), 40, 1),
    ]
    assert collect_tuples(
        lag.compute_retention_headroom(*input_dfs).select(
            "least_headroom", "overtaken_polls"
        )
    ) == [(-20, 1)]


def test_outages_use_per_job_scrape_interval(spark):
    values = dict.fromkeys([0, 10.2, 25.1, 70], 1)
    samples_df = make_samples_df(
        spark,
        make_metric_samples("m", values, job="producer"),
        make_metric_samples("m", values, job="node"),
    )
    result_df = scrapes.find_scrape_outages(samples_df).select("job", "missed_scrapes")
    assert collect_sorted_tuples(result_df) == [
        ("node", 2),
        ("producer", 2),
        ("producer", 8),
    ]


def test_sample_text_round_trips_edge_case_labels_and_values(spark, tmp_path):
    label_values = [
        'say "hi"',
        "back\\slash\\n\\",
        "two\nlines\r",
        "a=1,b={2} 3",
        "ñ",
        "x" * 50_000,
    ]
    values = {
        0: 1e-300,
        1.001: -12.5,
        2: float("inf"),
        3: float("-inf"),
        4: float("nan"),
    }
    samples_df = make_samples_df(
        spark,
        make_metric_samples("bare", values),
        *(make_metric_samples("ns:m", {0: 1}, z=text, a="1") for text in label_values),
    )
    write_sample_text(samples_df, str(tmp_path / "text"))
    columns = ("metric", series_name().alias("series"), "ts", "value")
    assert_results_equal(
        read_sample_text(spark, str(tmp_path / "text")).select(*columns),
        samples_df.select(*columns),
    )


def test_malformed_lines_parse_to_samples_with_null_value(spark):
    # The last four lines are deliberately corrupted.
    valid_lines = ["# TYPE up gauge", " ", "up 1", 'up{job="a",} 2e0 0']
    malformed_lines = ["up1", 'up{job="a} 1', "up one", 'up{job="a",job="b"} 1']
    lines_df = spark.createDataFrame(
        [(line,) for line in valid_lines + malformed_lines], "line string"
    )
    assert collect_tuples(
        scrapes.parse_sample_lines(
            lines_df.withColumn("scraped_at", F.lit(timestamp_at(5)))
        )
    ) == [
        ("up", [], timestamp_at(5), 1.0),
        ("up", [("job", "a")], EPOCH, 2.0),
        *[("", [("line", line)], timestamp_at(5), None) for line in malformed_lines],
    ]
