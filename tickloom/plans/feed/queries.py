"""Plans for producer-side feed processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.datasets import CANDLES, TICKS
from tickloom.functions.columns import explode_structs
from tickloom.functions.labels import label
from tickloom.jobs.feed import reprocess_frames, republish
from tickloom.operators import frames, reports
from tickloom.operators.delivery import producer_samples
from tickloom.operators.series import get_latest_samples
from tickloom.operators.watchlists import summarise_watchlist_activity
from tickloom.schemas import KLINE, TICKER, select_fields
from tickloom.session import new_scratch_path
from tickloom.sinks.folders import publish_snapshot
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.ingest import TickerIngest
from tickloom.streaming.producer import Producer
from tickloom.streaming.producer_metrics import ProducerMetrics


def feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and return each frame's published message, or the reason it was not published."""
    producer = Producer.in_workspace(spark).run(
        stream_table(spark, data_dir, "feed_frames")
    )
    ticks_df = _published(
        spark, producer.ticker_topic, select_fields(TICKER, "timestamp", "precio")
    )
    candles_df = _published(
        spark, producer.kline_topic, select_fields(KLINE, "timestamp", "close")
    )
    sent_df = ticks_df.withColumnRenamed("precio", "price").unionByName(
        candles_df.withColumnRenamed("close", "price")
    )
    quarantined_df = producer.quarantine().select(
        "frame_id", F.col("reason").alias("outcome")
    )
    frame_cols = (
        F.col("log_offset").alias("frame_id"),
        F.lit(frames.SENT).alias("outcome"),
    )
    return sent_df.select(
        *frame_cols, "topic", "msg_key", "timestamp", "price"
    ).unionByName(quarantined_df, allowMissingColumns=True)


def feed_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export producer metric samples: price and volume per pair, messages sent and socket errors."""
    samples_df = producer_samples(
        read_table(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "send_log"),
    )
    return _select_topic_pair_metrics(
        publish_snapshot(samples_df, new_scratch_path(spark, "producer_samples"))
    )


def stream_producer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute producer metrics from the frame stream alone and return the latest published values."""
    job = ProducerMetrics.in_workspace(spark).run(
        stream_table(spark, data_dir, "feed_frames")
    )
    return _select_topic_pair_metrics(get_latest_samples(job.samples.read()))


def feed_to_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish frames, ingest the ticker topic and build the daily price report."""
    producer = Producer.in_workspace(spark).run(
        stream_table(spark, data_dir, "feed_frames")
    )
    job = TickerIngest.in_workspace(spark).run(producer.ticker_topic.stream(spark))
    return reports.daily_price_stats(
        reports.compute_daily_stats(job.history()), "num_alerts"
    )


def feed_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by hour, message type and outcome to detect changes in the feed format."""
    return frames.count_hourly_outcomes(
        frames.classify_frames(read_table(spark, data_dir, "feed_frames"))
    )


def normalize_ticker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived frames into typed ticks, deriving the 24-hour change where it is missing."""
    return reprocess_frames(
        read_table(spark, data_dir, "feed_frames"),
        TICKS,
        new_scratch_path(spark, "reprocessed"),
    )


def normalize_kline_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived frames into typed, flattened candles."""
    return reprocess_frames(
        read_table(spark, data_dir, "feed_frames"),
        CANDLES,
        new_scratch_path(spark, "reprocessed"),
    )


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and alerts matching each watchlist entry to help detect mistyped pairs."""
    return summarise_watchlist_activity(
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "ticker_history"),
    )


def ticker_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick history into a new ticker topic and return the published messages."""
    topic = ParquetTopic(new_scratch_path(spark, "ticker_topic"))
    republish(read_table(spark, data_dir, "ticker_history"), TICKS, topic)
    return _published(
        spark, topic, select_fields(TICKER, "timestamp", "precio", "ts_iso")
    ).drop("log_offset")


def _select_topic_pair_metrics(samples_df: DataFrame) -> DataFrame:
    return samples_df.select(
        "metric", label("topic").alias("topic"), label("par").alias("par"), "value"
    )


def _published(
    spark: SparkSession, topic: ParquetTopic, schema: StructType
) -> DataFrame:
    """Read a topic's messages as strings and parse the JSON fields in ``schema`` into columns."""
    string_cols = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    records_df = topic.read(spark).select("log_offset", "topic", *string_cols)
    return records_df.select("*", explode_structs(F.from_json("msg_value", schema)))
