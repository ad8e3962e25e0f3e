"""Producer that parses raw feed frames and publishes keyed messages to the ticker and kline topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import CANDLES, TICKS, Dataset
from tickloom.operators import frames
from tickloom.operators.messages import encode
from tickloom.operators.watchlists import parse_watchlist
from tickloom.session import cached, run_concurrently
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty
from tickloom.sources.topics import ParquetTopic, Topic
from tickloom.streaming.job import StreamJob


class Producer(StreamJob):
    """Publishes every valid tick and candle, and quarantines the other frames with a rejection reason.

    The topics default to folders under ``output``, where a message's offset is its ``frame_id``,
    so it can be traced to the source frame. A comma-separated ``watchlist`` restricts which pairs are published.
    """

    reads = ("feed_frames",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        ticker_topic: Topic | None = None,
        kline_topic: Topic | None = None,
        watchlist: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.ticker_topic = ticker_topic or ParquetTopic(f"{output}/{TICKS.topic}")
        self.kline_topic = kline_topic or ParquetTopic(f"{output}/{CANDLES.topic}")
        self.pairs = None if watchlist is None else parse_watchlist(watchlist)
        self.quarantine_path = f"{output}/quarantine/frames"
        for topic in (self.ticker_topic, self.kline_topic):
            if isinstance(topic, ParquetTopic):
                topic.create(spark)

    def prepare(self, feed_frames: DataFrame) -> DataFrame:
        return frames.classify_frames(feed_frames, self.pairs)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        def publish(df: DataFrame, dataset: Dataset, topic: Topic) -> None:
            topic.publish(
                encode(df, dataset, F.col("frame_id"), F.col("received_at")), commit
            )

        with cached(batch):
            writes = {
                TICKS.name: partial(
                    publish, frames.frame_ticks(batch), TICKS, self.ticker_topic
                ),
                CANDLES.name: partial(
                    publish, frames.frame_candles(batch), CANDLES, self.kline_topic
                ),
                "unsent": partial(
                    append_once,
                    frames.get_rejected_frames(batch),
                    self.quarantine_path,
                    commit,
                    ["reason"],
                ),
            }
            route = F.when(F.col("outcome") == frames.SENT, F.col("tipo")).otherwise(
                "unsent"
            )
            counts = batch.select(
                *[F.count_if(route == name).alias(name) for name in writes]
            ).first()
            run_concurrently(
                self.spark, [write for name, write in writes.items() if counts[name]]
            )

    def quarantine(self) -> DataFrame:
        """Return the unpublished frames with their payload and rejection reason."""
        return read_parquet_or_empty(
            self.spark, self.quarantine_path, frames.QUARANTINED_FRAME
        )
