"""Plans that ingest topics into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators.delivery import reconcile_ingest_metrics
from tickloom.operators.quality import summarise_partitions
from tickloom.operators.unions import stack
from tickloom.schemas import POSITION
from tickloom.session import new_scratch_path
from tickloom.sinks.journal import get_metrics_journal
from tickloom.sources.tables import read_table, stream_table, table_path
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.first_copies import ClosedCandleDeduplicator, TickDeduplicator
from tickloom.streaming.ingest import (
    IngestSettings,
    KlineIngest,
    TickerIngest,
    run_ingest_service,
)
from tickloom.streaming.job import supervise_queries
from tickloom.streaming.recovery import summarize_ingested_offsets, run_recovery_drill
from tickloom.streaming.ticks import LateTicks
from tickloom.streaming.upserts import CurrentCandles, DailyStatistics


def ticker_stream_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticker topic into a history table partitioned by pair and date, flagging pumps and dumps."""
    job = TickerIngest.in_workspace(spark).run(
        stream_table(spark, data_dir, "ticker_topic")
    )
    return job.history().drop(*POSITION.names)


def kline_stream_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle topic into a history table partitioned by pair and date."""
    job = KlineIngest.in_workspace(spark).run(
        stream_table(spark, data_dir, "kline_topic")
    )
    return job.history().drop(*POSITION.names)


def market_stream_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingest jobs concurrently and summarise each job's output per pair and date."""
    root = new_scratch_path(spark, "ingest_service")
    settings = IngestSettings(
        ticker_topic=ParquetTopic(table_path(data_dir, "ticker_topic")),
        kline_topic=ParquetTopic(table_path(data_dir, "kline_topic")),
        output=f"{root}/output",
        checkpoint=f"{root}/checkpoint",
    )
    return summarise_partitions(
        {job.dataset.name: job.history() for job in run_ingest_service(spark, settings)}
    )


def monitored_ticker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ticker topic's partitions between two ingest jobs and reconcile each job's metrics with its output."""
    metrics_path = new_scratch_path(spark, "monitoring")
    topic_df = stream_table(spark, data_dir, "ticker_topic")
    jobs = {
        name: TickerIngest.in_workspace(
            spark,
            target={"job": "streaming", "instance": name},
            metrics_output=metrics_path,
        )
        for name in ("streaming-a:8001", "streaming-b:8001")
    }
    shard_dfs = (
        topic_df.filter(F.pmod("partition_id", F.lit(len(jobs))) == index)
        for index in range(len(jobs))
    )
    supervise_queries(
        query
        for job, shard_df in zip(jobs.values(), shard_dfs)
        for query in job.queries(shard_df)
    )
    history_df = stack({name: job.history() for name, job in jobs.items()}, "instance")
    return reconcile_ingest_metrics(
        history_df, get_metrics_journal(spark, metrics_path).read()
    )


def ingest_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the ticker ingest job, then count records per partition to check for loss or duplicates."""
    records_df = read_table(spark, data_dir, "ticker_topic")
    return summarize_ingested_offsets(
        run_recovery_drill(records_df, new_scratch_path(spark, "recovery_drill"))
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ticker stream, dropping ticks redelivered by retries and replays."""
    job = TickDeduplicator.in_workspace(spark).run(
        stream_table(spark, data_dir, "ticker_topic")
    )
    date_col = utc_date("timestamp").alias("fecha")
    return job.passed.read().select(
        "par", "timestamp", date_col, *POSITION.names, "precio", "cambio_pct"
    )


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed candles and their corrections from the candle stream, dropping open updates and retries."""
    return (
        ClosedCandleDeduplicator.in_workspace(spark)
        .run(stream_table(spark, data_dir, "kline_topic"))
        .passed.read()
    )


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that arrived more than a minute behind their partition's event-time high watermark."""
    job = LateTicks.in_workspace(spark).run(
        stream_table(spark, data_dir, "ticker_topic")
    )
    return job.late().select(
        *POSITION.names, "par", "timestamp", "high_mark", "behind_ms"
    )


def candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each candle, seeded from the history and upserted from the candle stream."""
    job = CurrentCandles.in_workspace(spark)
    job.seed(read_table(spark, data_dir, "kline_history"))
    return (
        job.run(stream_table(spark, data_dir, "kline_topic"))
        .table.read()
        .drop("ts_iso")
    )


def daily_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price report, seeded from the history and updated incrementally from the ticker stream."""
    job = DailyStatistics.in_workspace(spark)
    job.seed(read_table(spark, data_dir, "ticker_history"))
    return job.run(stream_table(spark, data_dir, "ticker_topic")).figures()
