"""Data quality checks for the completeness, timeliness and validity of the history tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    parse_receipt_ms,
    utc_date,
)
from tickloom.functions.market import has_pair
from tickloom.operators.quantiles import nearest_rank, compute_value_ranks
from tickloom.operators.unions import stack
from tickloom.operators.versions import deduplicate_with_counts

REPEATED_ROW = "repeated_row"
RULE_NAMES = (
    "no_pair",
    "bad_date",
    "bad_price",
    "out_of_range",
    "bad_volume",
    REPEATED_ROW,
)


def summarise_partitions(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and first and last event time per ``dataset``, pair and partition date."""
    combined_df = stack(
        {
            name: history.select("par", "fecha", "timestamp")
            for name, history in histories.items()
        },
        "dataset",
    )
    return combined_df.groupBy("dataset", "par", "fecha").agg(
        F.count("*").alias("num_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def summarise_tick_partitions(ticks: DataFrame) -> DataFrame:
    """Return the row count (including duplicates), distinct event time count and mean price per pair and partition date."""
    return ticks.groupBy("par", "fecha").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("timestamp").alias("num_timestamps"),
        F.avg("precio").alias("precio_medio"),
    )


def _violates(constraint: Column) -> Column:
    return ~constraint.eqNullSafe(True)


def failing_rows(history: DataFrame, price_col: str) -> DataFrame:
    """Return the distinct rows that fail validation, with their number of ``copies`` and violated ``rules``."""
    price = F.col(price_col)
    violations = {
        "no_pair": ~has_pair(),
        "bad_date": _violates(F.col("fecha") == utc_date("timestamp")),
        "bad_price": _violates((price > 0) & (F.col("open") > 0)),
        "out_of_range": (price < F.col("low")) | (price > F.col("high")),
        "bad_volume": _violates(F.col("volumen") >= 0),
        REPEATED_ROW: F.col("copies") > 1,
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(violations[name], name) for name in RULE_NAMES])
    )
    return (
        deduplicate_with_counts(history)
        .filter(F.greatest(*violations.values()))
        .withColumn("rules", failed_rules)
    )


def count_rule_failures(history: DataFrame, failed_df: DataFrame) -> DataFrame:
    """Count the rows ``checked`` and ``failed`` per rule. A row's first occurrence is not counted as a duplicate."""

    def count_failures(rule: str) -> Column:
        row_count = F.col("copies") - (1 if rule == REPEATED_ROW else 0)
        return F.coalesce(
            F.sum(F.when(F.array_contains("rules", rule), row_count)), F.lit(0)
        ).alias(rule)

    counts = failed_df.agg(*map(count_failures, RULE_NAMES)).unpivot(
        [], list(RULE_NAMES), "rule", "failed"
    )
    return counts.select(
        "rule", history.select(F.count("*")).scalar().alias("checked"), "failed"
    )


def compute_receipt_delays(
    ticks: DataFrame, allowed_lateness_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute exact quantiles of the delay from event time to receipt time, per pair and day.

    ``late_ticks`` counts delays above the allowed lateness; ``early_ticks`` counts negative delays (clock skew).
    Ticks with an out-of-range timestamp, such as one sent in microseconds, are grouped under a null date.
    """
    keys, delay = ["par", "fecha"], F.col("delay")
    delays = ticks.filter(F.col("par").isNotNull()).select(
        "par",
        utc_date("timestamp").alias("fecha"),
        F.try_subtract(parse_receipt_ms("ts_iso"), "timestamp").alias("delay"),
    )

    def count_ticks_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    ranks = compute_value_ranks(
        delays.filter(delay.isNotNull()), keys, "delay", floor_to(delay, MINUTE_MS)
    )
    return ranks.groupBy(*keys).agg(
        F.sum("occurrences").alias("num_ticks"),
        nearest_rank("delay", 50).alias("p50_ms"),
        nearest_rank("delay", 95).alias("p95_ms"),
        F.max(delay).alias("max_ms"),
        count_ticks_if(delay > allowed_lateness_ms).alias("late_ticks"),
        count_ticks_if(delay < 0).alias("early_ticks"),
    )


def compute_feed_coverage(ticks: DataFrame) -> DataFrame:
    """Count the distinct seconds with a tick per pair and day; an empty ``par`` marks the all-pairs rollup.

    A day's seconds fit in an 11 kB bitmap, about the size of a sketch, so the counts are exact.
    Coverage of the whole feed comes from the union of the per-pair bitmaps.
    """
    second_of_day = F.floor(F.pmod("timestamp", F.lit(DAY_MS)) / SECOND_MS) + 1
    return (
        ticks.filter(has_pair() & F.col("timestamp").isNotNull())
        .groupBy(
            "par",
            utc_date("timestamp").alias("fecha"),
            F.bitmap_bucket_number(second_of_day).alias("bucket"),
        )
        .agg(
            F.count("*").alias("num_ticks"),
            F.bitmap_construct_agg(F.bitmap_bit_position(second_of_day)).alias(
                "seconds"
            ),
        )
        .withColumn("par", F.explode(F.array("par", F.lit(""))))
        .groupBy("par", "fecha", "bucket")
        .agg(
            F.sum("num_ticks").alias("num_ticks"),
            F.bitmap_count(F.bitmap_or_agg("seconds")).alias("seconds"),
        )
        .groupBy("par", "fecha")
        .agg(
            F.sum("num_ticks").alias("num_ticks"),
            F.sum("seconds").alias("seconds_covered"),
        )
    )
