"""Plans that monitor the health of the producer, broker and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import delivery, lag, messages
from tickloom.operators.unions import stack
from tickloom.schemas import TICKER, select_fields
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.delivery_monitor import DeliveryMonitor


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: read_table(spark, data_dir, f"{dataset}_topic")
        for dataset in ("ticker", "kline")
    }


def send_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the producer's cumulative message counter per topic and pair at its five-second scrape interval."""
    return delivery.send_counters(read_table(spark, data_dir, "send_log"))


def send_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative send latency histogram per topic, using the producer's buckets."""
    return delivery.send_latency_histogram(read_table(spark, data_dir, "send_log"))


def producer_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream acknowledged sends into counter and latency samples for two panels and the silent-producer alert."""
    monitor = DeliveryMonitor.in_workspace(spark).run(
        stream_table(spark, data_dir, "send_log")
    )
    return monitor.samples.read().select("metric", "series", "ts", "value")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail send latency per topic and hour, more precisely than the fixed buckets allow."""
    return delivery.compute_send_latency_quantiles(
        read_table(spark, data_dir, "send_log")
    )


def microbatch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, empty and repeated batches, row counts, p95 duration and trigger overruns per stream and hour."""
    return delivery.microbatch_health(read_table(spark, data_dir, "batch_log"))


def batch_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative micro-batch duration histogram per site and stream, using the streaming job's buckets."""
    return delivery.compute_batch_duration_histogram(
        read_table(spark, data_dir, "batch_log")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag, in messages, at every broker poll."""
    return lag.consumer_lag(
        read_table(spark, data_dir, "log_offsets"),
        read_table(spark, data_dir, "group_commits"),
    )


def consumer_retention_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each consumer group came to losing unread records to retention, per partition."""
    offsets_df = read_table(spark, data_dir, "log_offsets")
    commits_df = read_table(spark, data_dir, "group_commits")
    return lag.compute_retention_headroom(offsets_df, commits_df)


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew from keying by pair, and the dominant pair in each partition."""
    return delivery.compute_partition_skew(
        DataFrame.unionByName(*_read_topics(spark, data_dir).values())
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that the streams silently skipped because they tolerate data loss."""
    return stack(
        {
            name: delivery.find_offset_gaps(records_df)
            for name, records_df in _read_topics(spark, data_dir).items()
        },
        "dataset",
    )


def topic_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded records and decode failures by reason for each topic partition."""

    def summarise_outcomes(records_df: DataFrame) -> DataFrame:
        return delivery.summarise_decode_outcomes(
            messages.decode_timed(records_df, select_fields(TICKER, "par", "timestamp"))
        )

    return stack(
        {
            name: summarise_outcomes(records_df)
            for name, records_df in _read_topics(spark, data_dir).items()
        },
        "dataset",
    )
