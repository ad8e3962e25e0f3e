"""Plans that read, validate and maintain the history tables."""

import datetime
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import CANDLES, DATASETS, TICKS, Dataset
from tickloom.functions.clock import DAY_MS, floor_to
from tickloom.jobs.maintenance import backfill_history, compact_history, compact_into
from tickloom.jobs.reports import check_quality
from tickloom.operators import candles, quality
from tickloom.operators.unions import stack
from tickloom.schemas import TICKER_HISTORY
from tickloom.session import new_scratch_path, create_empty_df, run_concurrently
from tickloom.sinks.history import append_history
from tickloom.sources.catalog import register_history
from tickloom.sources.history import DateRange, read_partitions, read_pair_day
from tickloom.sources.tables import read_table, table_path
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.ingest import TickerIngest


def history_catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both histories as external tables and list their partitions through SQL.

    Each history's latest date is written after registration to simulate a running ingest job.
    Registering the table again discovers the new partitions.
    """
    root = new_scratch_path(spark, "histories")
    suffix = uuid.uuid4().hex

    def write_and_register(dataset: str) -> DataFrame:
        history_df = read_table(spark, data_dir, f"{dataset}_history")
        path = f"{root}/{dataset}"
        is_latest = F.col("fecha").eqNullSafe(
            history_df.select(F.max("fecha")).first()[0]
        )
        append_history(history_df.filter(~is_latest), path)
        register_history(spark, f"{dataset}_{suffix}", path, history_df.schema)
        append_history(history_df.filter(is_latest), path)
        return register_history(spark, f"{dataset}_{suffix}", path, history_df.schema)

    tables = run_concurrently(
        spark, [partial(write_and_register, dataset) for dataset in DATASETS]
    )
    return quality.summarise_partitions(dict(zip(DATASETS, tables))).drop(
        "first_timestamp"
    )


def history_pair_day_scan(
    spark: SparkSession, data_dir: str, pair: str = "KORUSDX"
) -> DataFrame:
    """Partition the tick history by pair and date, then read one pair's ticks for the day before the latest date."""
    ticks_df = read_table(spark, data_dir, "ticker_history")
    path = new_scratch_path(spark, "ticker")
    append_history(ticks_df, path)
    latest_date = ticks_df.select(F.max("fecha")).first()[0]
    if latest_date is None:
        return create_empty_df(spark, TICKER_HISTORY)
    return read_pair_day(
        spark, path, TICKER_HISTORY, pair, latest_date - datetime.timedelta(days=1)
    )


def ticker_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tick history, removing duplicates caused by replays."""
    return _compact_history(spark, data_dir, TICKS)


def kline_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the candle history, removing duplicates and superseded updates."""
    return _compact_history(spark, data_dir, CANDLES)


def live_history_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: ingest up to midnight, compact that day in place, resume ingestion and count rows via SQL."""
    root = new_scratch_path(spark, "live_history")
    table_name = f"ticker_{uuid.uuid4().hex}"
    records_df = read_table(spark, data_dir, "ticker_topic")
    topic = ParquetTopic(f"{root}/topic")
    path = f"{root}/{TICKS.name}"
    appended_ms = F.unix_millis("appended_at")
    midnight_ms = records_df.select(floor_to(F.max(appended_ms), DAY_MS)).first()[0]

    def publish_and_ingest(batch_df: DataFrame) -> None:
        topic.publish(batch_df)
        TickerIngest(spark, root, f"{root}/checkpoint").run(topic.stream(spark))

    append_history(read_table(spark, data_dir, "ticker_history"), path)
    register_history(spark, table_name, path, TICKS.ingested)
    if midnight_ms is not None:
        publish_and_ingest(records_df.filter(appended_ms < midnight_ms))
        completed_day = datetime.date(1970, 1, 1) + datetime.timedelta(
            days=midnight_ms // DAY_MS - 1
        )
        compact_history(
            spark,
            path,
            TICKS,
            f"{root}/quarantine/keyless",
            DateRange(completed_day, completed_day),
        )
        publish_and_ingest(records_df.filter(appended_ms >= midnight_ms))
    return quality.summarise_tick_partitions(
        register_history(spark, table_name, path, TICKS.ingested)
    )


def ticker_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the ticks retained in the topic and report the rows inserted per pair and day."""
    return _summarize_backfill(spark, data_dir, TICKS, "precio")


def kline_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the candles retained in the topic and report the rows inserted per pair and day."""
    return _summarize_backfill(spark, data_dir, CANDLES, "close")


def closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final version of each closed candle, its occurrence count and whether it was corrected."""
    return candles.closed_candles(read_table(spark, data_dir, "kline_history"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges where a pair has no closed one-minute candle and needs a backfill."""
    return candles.find_candle_gaps(read_table(spark, data_dir, "kline_history"))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both histories, write out the failing rows and count the violations of each rule."""
    history_paths = (
        table_path(data_dir, "ticker_history"),
        table_path(data_dir, "kline_history"),
    )
    return stack(
        check_quality(spark, *history_paths, new_scratch_path(spark, "failing_rows")),
        "dataset",
    )


def ingest_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tick delay from event time to receipt, per pair and day, to help choose the allowed lateness."""
    return quality.compute_receipt_delays(read_table(spark, data_dir, "ticker_history"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct seconds with a tick on each day, per pair and overall."""
    return quality.compute_feed_coverage(read_table(spark, data_dir, "ticker_history"))


def _compact_history(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    root = new_scratch_path(spark, "compacted")
    source_path = table_path(data_dir, f"{dataset.name}_history")
    return compact_into(
        spark, source_path, f"{root}/{dataset.name}", dataset, f"{root}/quarantine"
    )


def _summarize_backfill(
    spark: SparkSession, data_dir: str, dataset: Dataset, price_col: str
) -> DataFrame:
    root = new_scratch_path(spark, "backfill")
    path = f"{root}/{dataset.name}"
    records_df = read_table(spark, data_dir, f"{dataset.name}_topic")
    append_history(read_table(spark, data_dir, f"{dataset.name}_history"), path)
    inserted_df = backfill_history(records_df, dataset, path, f"{root}/quarantine")
    dfs_by_name = {
        "merged": read_partitions(spark, path, dataset.history),
        "inserted": inserted_df,
    }
    is_merged = F.col("part") == "merged"
    merged_count = F.count_if(is_merged)
    inserted_count = F.count_if(~is_merged)
    return (
        stack(
            {
                name: df.select("par", "fecha", price_col)
                for name, df in dfs_by_name.items()
            },
            "part",
        )
        .groupBy("par", "fecha")
        .agg(
            (merged_count - inserted_count).alias("rows_before"),
            inserted_count.alias("inserted"),
            merged_count.alias("rows_after"),
            F.avg(F.when(is_merged, F.col(price_col))).alias("precio_medio"),
        )
    )
