"""Streaming jobs that remove duplicates introduced by retries and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.datasets import CANDLES
from tickloom.functions.clock import MINUTE_MS, instant
from tickloom.operators import messages
from tickloom.operators.candles import is_closed
from tickloom.operators.stretches import Stretches
from tickloom.operators.ticks import TICK_KEY
from tickloom.schemas import KLINE, LONG, POSITION, TICKER, record, select_fields
from tickloom.session import cached
from tickloom.sinks.append import Commit
from tickloom.sinks.journal import Journal
from tickloom.sinks.tables import SlicedTable
from tickloom.streaming.job import StreamJob


class StreamDeduplicator(StreamJob):
    """Emits the first message for each ``key``, no matter how late it or its duplicates arrive.

    Seen keys are stored in a table partitioned by ``time``, and each batch reads only the minutes its messages
    fall in. ``dropDuplicates`` would either keep all keys in state or evict them at the watermark.
    """

    folder: str
    schema: StructType
    key: tuple[str, ...]
    time: str

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.passed = Journal(
            spark, f"{output}/{self.folder}", self.schema, F.col(self.time)
        )
        seen_schema = record(key=select_fields(self.schema, *self.key), filed_ms=LONG)
        self.seen = SlicedTable(
            spark,
            f"{output}/seen",
            seen_schema,
            F.col("filed_ms"),
            10 * MINUTE_MS,
            ["filed_ms"],
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        if self.seen.has_applied(commit):
            return
        # Wrapping the key columns in a struct makes the join null-safe.
        lookup_columns = {
            "key": F.struct(*self.key),
            "filed_ms": F.zeroifnull(F.unix_millis(instant(self.time))),
        }
        with cached(
            messages.deduplicate_messages(batch, self.key).withColumns(lookup_columns)
        ) as deduplicated:
            if not (time_ranges := Stretches.of(deduplicated, "filed_ms")):
                return
            seen_keys = self.seen.read(
                self.seen.slices_in(time_ranges), time_ranges.hold("filed_ms")
            )
            with cached(
                deduplicated.join(seen_keys, "key", "left_anti")
            ) as new_messages:
                # Write the seen keys last, so a replay cannot mistake this batch's messages for duplicates.
                self.passed.append(new_messages, commit)
                self.seen.append(new_messages, commit)


class TickDeduplicator(StreamDeduplicator):
    """Emits the first occurrence of each tick, no matter how late its duplicates arrive."""

    folder = "distinct_ticks"
    schema = record(TICKER, POSITION)
    key = TICK_KEY
    time = "timestamp"

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic, *TICKER.names)


class ClosedCandleDeduplicator(StreamDeduplicator):
    """Emits each distinct closed-candle message once. A correction counts as a new message."""

    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds
    folder = "closed_candles"
    schema = KLINE
    key = tuple(KLINE.names)
    time = "open_time"

    def prepare(self, kline_topic: DataFrame) -> DataFrame:
        return messages.candles(kline_topic, *KLINE.names, need_timestamp=False).filter(
            is_closed()
        )
