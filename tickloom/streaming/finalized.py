"""Windowed indicators that are emitted once, when final, using a watermark to bound streaming state."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.datasets import CANDLES, TICKS, Dataset
from tickloom.functions.clock import instant
from tickloom.functions.columns import named
from tickloom.operators import indicators, messages
from tickloom.operators.blocks import SlidingWindows
from tickloom.operators.candles import is_closed
from tickloom.schemas import POSITION, TIMESTAMP, record, select_fields
from tickloom.session import create_empty_df
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty
from tickloom.sinks.journal import Journal
from tickloom.sources.storage import Location
from tickloom.sources.tables import stream_parquet
from tickloom.streaming.job import StreamJob, append_stateful, supervise_queries
from tickloom.streaming.ticks import ALLOWED_LATENESS_MS


class FinalizedWindows(StreamJob):
    """Appends each pair's sliding windows once they are final, and routes late messages to a separate output.

    A message is late if the broker received it more than ``allowance_ms`` after its event time.
    Lateness depends only on the record, not on micro-batch boundaries.

    Event time can run ahead of broker time, but must not close a window that can still receive
    on-time messages. The watermark therefore follows the earlier of the two, until ``end_log``
    signals that no more messages will arrive.
    """

    dataset: Dataset
    sliding: SlidingWindows
    summary: StructType
    fields: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        allowance_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(spark, output, checkpoint)
        self.allowance_ms = allowance_ms
        self._end_marks = Location(spark, f"{checkpoint}/end_of_log")
        schema = self._published(create_empty_df(spark, self.summary)).schema
        self.windows = Journal(
            spark, f"{output}/final_windows", schema, F.unix_millis("window_start")
        )
        self.late_path = f"{output}/late"
        self.late_schema = record(POSITION, self.dataset.message, appended_at=TIMESTAMP)

    @abstractmethod
    def _summarise(self) -> list[Column]:
        """Return the aggregate expressions that compute a window's ``summary``."""

    @abstractmethod
    def _figures(self) -> dict[str, Column]:
        """Return the output columns derived from a window's summary."""

    def _published(self, summaries: DataFrame) -> DataFrame:
        return summaries.select("par", *named(self._figures()))

    def _is_counted(self) -> Column:
        return self._is_on_time()

    def queries(self, topic: DataFrame, live: bool = False) -> Iterator[StreamingQuery]:
        late_messages = self._messages(topic, self.dataset.message.names).filter(
            ~self._is_on_time()
        )
        late_writer = (
            late_messages.select(*self.late_schema.names)
            .writeStream.format("parquet")
            .option("path", self.late_path)
        )
        yield self._store_batches(
            self.prepare(topic), f"{self.checkpoint}/windows", live
        )
        yield self._launch(late_writer, f"{self.checkpoint}/late", live)

    def prepare(self, topic: DataFrame) -> DataFrame:
        delay = f"{self.allowance_ms} milliseconds"
        self._end_marks.make_folder()
        end_markers = stream_parquet(
            self.spark, self._end_marks.path, record(event_time=TIMESTAMP)
        )
        events = (
            self._counted(topic)
            .unionByName(end_markers, allowMissingColumns=True)
            .withWatermark("event_time", delay)
        )
        # Spark uses the minimum of a query's watermarks. This branch adds a broker-time watermark but emits no rows.
        broker_times = (
            topic.select(F.col("appended_at").alias("event_time"))
            .union(end_markers)
            .withWatermark("event_time", delay)
        )
        events = events.unionByName(
            broker_times.filter(F.col("event_time").isNull()), allowMissingColumns=True
        )
        size = f"{self.sliding.size_ms} milliseconds"
        slide = f"{self.sliding.slide_ms} milliseconds"
        summaries = events.groupBy("par", F.window("event_time", size, slide)).agg(
            *self._summarise()
        )
        return self._published(
            summaries.withColumn("start_ms", F.unix_millis("window.start"))
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        append_stateful(batch.filter(F.col("par").isNotNull()), self.windows, commit)

    def end_log(self, records: DataFrame, topic: DataFrame) -> Self:
        """Drain the ``topic`` stream, then write an end marker so broker time no longer holds back the watermark.

        ``records`` is the same log as a static DataFrame. This emits the windows that are final as of the maximum
        event time of the aggregated messages. Call it only if the log will receive no more messages.
        """
        self.run(topic)
        end_marker = self._counted(records).select(
            F.max("event_time").alias("event_time")
        )
        append_once(end_marker.dropna(), self._end_marks.path, commit=None)
        supervise_queries(
            [
                self._store_batches(
                    self.prepare(topic), f"{self.checkpoint}/windows", live=False
                )
            ]
        )
        return self

    def late(self) -> DataFrame:
        """Return the messages that arrived too late to be aggregated."""
        return read_parquet_or_empty(self.spark, self.late_path, self.late_schema)

    def _messages(self, topic: DataFrame, fields: Sequence[str]) -> DataFrame:
        schema = select_fields(self.dataset.message, "par", "timestamp", *fields)
        return messages.filter_valid_messages(messages.decode_timed(topic, schema))

    def _counted(self, topic: DataFrame) -> DataFrame:
        events = self._messages(topic, self.fields).filter(self._is_counted())
        return events.select(
            "par", *self.fields, instant("timestamp").alias("event_time")
        )

    def _is_on_time(self) -> Column:
        delay_us = F.unix_micros("appended_at") - F.unix_micros(instant("timestamp"))
        return F.coalesce(delay_us <= self.allowance_ms * 1000, F.lit(False))


class FinalizedMovingAverages(FinalizedWindows):
    """Emits the final five-minute average price, price range, average volume and volatility for each pair."""

    dataset = TICKS
    sliding = indicators.SMA_WINDOWS
    summary = indicators.SMA_SUMMARY
    fields = ("precio", "volumen")

    def _summarise(self) -> list[Column]:
        return indicators.summarise_ticks()

    def _figures(self) -> dict[str, Column]:
        return indicators.sma_output_columns(self.sliding)


class FinalizedRsi(FinalizedWindows):
    """Emits the final 14-minute relative strength index (RSI) for each pair."""

    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds
    dataset = CANDLES
    sliding = indicators.RSI_WINDOWS
    summary = indicators.RSI_SUMMARY
    fields = ("cerrada", "open", "close")

    def _is_counted(self) -> Column:
        return self._is_on_time() & is_closed()

    def _summarise(self) -> list[Column]:
        return indicators.summarise_candles()

    def _figures(self) -> dict[str, Column]:
        return indicators.rsi_output_columns()
