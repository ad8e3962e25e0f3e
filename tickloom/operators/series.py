"""Operators on metric series: latest values, resampling, counter growth, ratios and quantiles.

Samples without a finite value are dropped, and duplicates at the same timestamp resolve to the maximum
value. The ``series_keys`` keyword arguments are the expressions that identify a series, such as
``series=series_name()``; they become columns of the result. ``at`` (sample time) and ``t``
(evaluation time) are epoch microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_US, SECOND_US, ceil_to
from tickloom.functions.columns import is_finite, named
from tickloom.functions.labels import label, label_set
from tickloom.functions.parsing import decimal_number
from tickloom.operators.blocks import (
    BLOCK,
    block_width,
    replicate_to_blocks,
    steps_in_block,
)
from tickloom.schemas import LABELS

# Panels and alert rules are evaluated at this interval, aligned to the epoch.
STEP_S = 15
STEP_US = STEP_S * SECOND_US

# A series with no samples for this long is stale and has no current value.
STALE_AFTER_S = 300

_INFINITY = float("inf")


def _to_points(samples: DataFrame, series_keys: dict[str, Column]) -> DataFrame:
    return samples.filter(is_finite("value")).select(
        *named(series_keys), F.unix_micros("ts").alias("at"), "value"
    )


def _deduplicate_points(
    samples: DataFrame, series_keys: dict[str, Column]
) -> DataFrame:
    return (
        _to_points(samples, series_keys)
        .groupBy(*series_keys, "at")
        .agg(F.max("value").alias("value"))
    )


def _latest_point(condition: Column | None = None) -> Column:
    point = F.struct("at", "value")
    return F.max(point if condition is None else F.when(condition, point))


def filter_recent_samples(
    samples: DataFrame, seconds: int, now: Column | None = None
) -> DataFrame:
    """Filter samples to ``[now - seconds, now]``; ``now`` defaults to the latest sample timestamp."""

    def get_start_time(end_time: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(end_time) - seconds * SECOND_US)

    if now is None:
        # Keep the arithmetic inside the scalar subquery; applying it outside would prevent predicate pushdown.
        return samples.filter(
            F.col("ts") >= samples.select(get_start_time(F.max("ts"))).scalar()
        )
    return samples.filter(F.col("ts").between(get_start_time(now), now))


def deduplicate_samples(samples: DataFrame, **series_keys: Column) -> DataFrame:
    """Deduplicate samples by series and ``ts``, keeping the maximum ``value``."""
    points = _deduplicate_points(samples, series_keys)
    return points.select(*series_keys, F.timestamp_micros("at").alias("ts"), "value")


def latest(samples: DataFrame, **series_keys: Column) -> DataFrame:
    """Return the ``ts`` and ``value`` of the latest sample per series."""
    latest_df = (
        _to_points(samples, series_keys)
        .groupBy(*series_keys)
        .agg(_latest_point().alias("newest"))
    )
    return latest_df.select(
        *series_keys, F.timestamp_micros("newest.at").alias("ts"), "newest.value"
    )


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample per series, preserving the metric sample schema."""
    latest_df = latest(samples, metric=F.col("metric"), labels=label_set())
    return latest_df.withColumn("labels", F.from_json("labels", LABELS))


def resample(
    samples: DataFrame, step_us: int = STEP_US, **series_keys: Column
) -> DataFrame:
    """Return the latest ``value`` and ``num_samples`` in ``(t - step, t]`` for each series and step ``t``.

    The collected set holds only one step's distinct timestamps, so duplicates do not increase its size.
    """
    return (
        _to_points(samples, series_keys)
        .groupBy(ceil_to("at", step_us).alias("t"), *series_keys)
        .agg(
            _latest_point()["value"].alias("value"),
            F.size(F.collect_set("at")).cast("long").alias("num_samples"),
        )
        .select(*series_keys, "t", "value", "num_samples")
    )


def align_metrics(
    samples: DataFrame, left_metric: str, right_metric: str, **series_keys: Column
) -> DataFrame:
    """Resample two metrics into ``left`` and ``right`` columns, keeping the series and steps that have both.

    Uses a single scan and aggregation to avoid a join.
    """
    metric_samples = samples.filter(F.col("metric").isin(left_metric, right_metric))
    points = _to_points(
        metric_samples, {**series_keys, "is_left": F.col("metric") == left_metric}
    )
    return (
        points.groupBy(ceil_to("at", STEP_US).alias("t"), *series_keys)
        .agg(
            _latest_point(F.col("is_left"))["value"].alias("left"),
            _latest_point(~F.col("is_left"))["value"].alias("right"),
        )
        .dropna(subset=["left", "right"])
    )


def forward_fill_gauge(
    samples: DataFrame, stale_after_s: int = STALE_AFTER_S, **series_keys: Column
) -> DataFrame:
    """Forward-fill a gauge's ``value`` to each step ``t`` until the next sample or until it becomes stale."""
    sample_time = F.col("at")
    expires_at = sample_time + (stale_after_s * SECOND_US - 1)
    replicated_df = replicate_to_blocks(
        _deduplicate_points(samples, series_keys), sample_time, expires_at, HOUR_US
    )
    valid_until = (
        F.lead(sample_time).over(
            Window.partitionBy(*series_keys, BLOCK).orderBy(sample_time)
        )
        - 1
    )
    return replicated_df.withColumn("until", F.least(valid_until, expires_at)).select(
        *series_keys,
        steps_in_block(
            ceil_to(sample_time, STEP_US), F.col("until"), STEP_US, HOUR_US
        ).alias("t"),
        "value"
    )


def compute_counter_growth(
    samples: DataFrame, seconds: int, **series_keys: Column
) -> DataFrame:
    """Compute a counter's ``increase`` and per-second ``rate`` over ``[t - seconds, t]`` at each step ``t``.

    The increase is the sum of the deltas between consecutive samples in that range. A decrease is treated
    as a counter reset, with the new value as its delta. The rate divides by the time the samples span,
    without extrapolation. Steps with fewer than two samples are omitted.
    """
    return _compute_partitioned_growth(
        samples, seconds, series_keys, together=list(series_keys)
    ).drop(BLOCK)


def _compute_partitioned_growth(
    samples: DataFrame,
    seconds: int,
    series_keys: dict[str, Column],
    together: Sequence[str],
) -> DataFrame:
    """Compute counter growth, leaving the result partitioned by the ``together`` columns and time block."""
    sample_time = F.col("at")
    value = F.col("value")
    lookback_us = seconds * SECOND_US
    block_width_us = block_width(lookback_us, STEP_US)
    series_window = Window.partitionBy(*series_keys, BLOCK).orderBy(sample_time)
    prev_value = F.lag(value).over(series_window)
    delta = F.when(value < prev_value, value).otherwise(value - prev_value)
    return (
        replicate_to_blocks(
            _deduplicate_points(samples, series_keys),
            sample_time,
            sample_time + lookback_us,
            block_width_us,
        )
        .repartition(*together, BLOCK)
        .withColumns({"since": F.lag(sample_time).over(series_window), "rise": delta})
        .filter(F.col("since").isNotNull())
        .withColumn(
            "t",
            steps_in_block(
                ceil_to(sample_time, STEP_US),
                F.col("since") + lookback_us,
                STEP_US,
                block_width_us,
            ),
        )
        .groupBy(*series_keys, BLOCK, "t")
        .agg(
            F.sum("rise").alias("increase"),
            (F.sum("rise") / ((F.max(sample_time) - F.min("since")) / SECOND_US)).alias(
                "rate"
            ),
        )
    )


def histogram_quantile(
    samples: DataFrame, quantile: float, seconds: int, **series_keys: Column
) -> DataFrame:
    """Estimate a histogram's ``quantile`` over the trailing ``seconds`` at each step, as ``value``.

    ``samples`` are cumulative bucket counters with the upper bound in the ``le`` label, which is removed before
    ``series_keys`` are evaluated. The estimate is linearly interpolated within the bucket containing the rank.
    For the ``+Inf`` bucket it is the highest finite bound, and with no observations it is null.
    """
    bound = F.when(label("le") == "+Inf", _INFINITY).otherwise(
        decimal_number(label("le"))
    )
    buckets = samples.withColumns(
        {"bound": bound, "labels": F.map_filter("labels", lambda name, _: name != "le")}
    )
    growth_df = _compute_partitioned_growth(
        buckets.dropna(subset="bound"),
        seconds,
        {**series_keys, "bound": F.col("bound")},
        list(series_keys),
    )

    bucket_window = Window.partitionBy(*series_keys, BLOCK, "t").orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = growth_df.withColumns(
        {
            "lower": F.lag("bound").over(bucket_window),
            "below": F.max("increase").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "rank": quantile * F.max("increase").over(full_window),
            "usable": (F.max("bound").over(full_window) == _INFINITY)
            & (F.count("*").over(full_window) > 1),
        }
    )
    rank = F.col("rank")
    upper = F.col("bound")
    is_inf_bucket = F.col("bound") == _INFINITY
    is_target_bucket = ((F.col("increase") >= rank) | is_inf_bucket) & F.coalesce(
        F.col("below") < rank, F.lit(True)
    )
    lower = F.coalesce("lower", F.lit(0.0))
    count_below = F.coalesce("below", F.lit(0.0))
    interpolated = lower + (upper - lower) * F.try_divide(
        rank - count_below, F.col("increase") - count_below
    )
    estimate = F.when(rank != 0, F.when(is_inf_bucket, lower).otherwise(interpolated))
    return ranked_df.filter(F.col("usable") & is_target_bucket).select(
        *series_keys, "t", estimate.alias("value")
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bounds: Sequence[float]
) -> DataFrame:
    """Return the cumulative count ``n`` per group and upper bound ``le``, including ``+Inf``.

    Every row also has ``total_count`` and ``total_seconds``. Buckets are counted with conditional
    aggregation, so only the aggregated counts are exploded into rows.
    """
    buckets = [
        F.struct(
            F.lit(format_bucket_bound(bound)).alias("le"),
            F.count_if(F.col(value_col) <= bound).alias("n"),
        )
        for bound in (*bounds, _INFINITY)
    ]
    totals = (
        F.count("*").alias("total_count"),
        F.sum(value_col).alias("total_seconds"),
    )
    bucket_counts = (
        df.filter(is_finite(value_col))
        .groupBy(*keys)
        .agg(F.array(*buckets).alias("buckets"), *totals)
    )
    return bucket_counts.select(
        *keys, F.inline("buckets"), "total_count", "total_seconds"
    )


def format_bucket_bound(bound: float) -> str:
    """Format a bucket's upper bound as an ``le`` label value."""
    return "+Inf" if bound == _INFINITY else str(float(bound))
