"""Merge functions that combine the rows appended to a ``SlicedTable`` into its current state.

Each function can be reapplied to its own output. A table stores the name of its merge function, so it can be read
independently of the job that writes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import sum_columns
from tickloom.functions.moments import merge_price_summaries
from tickloom.operators import gauges, indicators
from tickloom.operators.candles import current_candles
from tickloom.operators.reports import price_report_columns

MergeFunction = Callable[[DataFrame], DataFrame]

# Signed row count in a revisions table: positive for inserts, negative for retractions.
COPY_COUNT_COL = "_copies"

_SAMPLE_KEY = ("ts", "metric", "series")


def all_rows(rows: DataFrame) -> DataFrame:
    return rows


def revisions(rows: DataFrame) -> DataFrame:
    """Net retractions against matching inserts and drop rows whose count is zero."""
    return (
        rows.groupBy(*rows.drop(COPY_COUNT_COL).columns)
        .agg(*sum_columns(COPY_COUNT_COL))
        .filter(F.col(COPY_COUNT_COL) != 0)
    )


def sma_windows(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("par", "start_ms")
        .agg(*indicators.merge_sma_summaries())
        .withColumns(indicators.sma_output_columns())
    )


def rsi_windows(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("par", "start_ms")
        .agg(*indicators.merge_rsi_summaries())
        .withColumns(indicators.rsi_output_columns())
    )


def daily_statistics(rows: DataFrame) -> DataFrame:
    daily_df = rows.groupBy("par", "start_ms").agg(
        *merge_price_summaries(), *sum_columns("num_ticks")
    )
    return daily_df.withColumns(
        {"fecha": utc_date("start_ms"), **price_report_columns()}
    )


def alert_counts(rows: DataFrame) -> DataFrame:
    max_abs_change = F.max("max_variacion_abs").alias("max_variacion_abs")
    return rows.groupBy("par", "tipo", "start_ms").agg(
        *sum_columns("num_alerts"), max_abs_change
    )


def greatest_samples(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SAMPLE_KEY).agg(
        F.any_value("labels").alias("labels"), F.max("value").alias("value")
    )


def summed_samples(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SAMPLE_KEY).agg(
        F.any_value("labels").alias("labels"), *sum_columns("value")
    )


def gauge_samples(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy(*_SAMPLE_KEY).agg(
        F.any_value("labels").alias("labels"),
        *sum_columns(*gauges.GAUGE_MEASURES.names)
    )
    return totals_df.withColumn("value", gauges.gauge_value())


MERGE_FUNCTIONS: dict[str, MergeFunction] = {
    merge_fn.__name__: merge_fn
    for merge_fn in (
        all_rows,
        revisions,
        sma_windows,
        rsi_windows,
        daily_statistics,
        current_candles,
        alert_counts,
        greatest_samples,
        summed_samples,
        gauge_samples,
    )
}
