"""Streaming jobs that log pump and dump alerts and separate late ticks from on-time ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS
from tickloom.operators import messages
from tickloom.operators.delivery import log_timeline
from tickloom.operators.moves import alert_lines
from tickloom.operators.ticks import TICK_KEY
from tickloom.schemas import LONG, POSITION, STRING, TICKER, record, select_fields
from tickloom.session import cached
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty
from tickloom.sinks.journal import Journal
from tickloom.sinks.tables import SnapshotTable
from tickloom.streaming.job import StreamJob

ALLOWED_LATENESS_MS = MINUTE_MS


class PumpDumpAlerts(StreamJob):
    """Logs one alert line for every tick whose 24-hour change is a pump or a dump."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = record(
            POSITION,
            select_fields(TICKER, *TICK_KEY, "precio", "cambio_pct"),
            tipo=STRING,
            message=STRING,
        )
        self.log = Journal(
            spark, f"{output}/alert_lines", schema, F.unix_millis("appended_at")
        )

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return alert_lines(
            messages.ticks(ticker_topic, "precio", "cambio_pct", need_timestamp=False)
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        self.log.append(batch, commit)


class LateTicks(StreamJob):
    """Classifies ticks as late or on time against their partition's high-water mark (maximum event time so far)."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        allowed_lateness_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(spark, output, checkpoint)
        self.allowance_ms = allowed_lateness_ms
        self.marks = SnapshotTable(
            spark, f"{output}/high_marks", record(partition_id=LONG, timestamp=LONG)
        )
        self.ticks_path = f"{output}/judged_ticks"
        self.schema = record(POSITION, TICKER, high_mark=LONG, behind_ms=LONG)

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic, *TICKER.names).drop("appended_at")

    def store(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            if not batch.count():
                return
            # A stored high-water mark has a null offset, so it sorts before its partition's ticks.
            ticks_with_state = batch.unionByName(
                self.marks.read(), allowMissingColumns=True
            )
            classified_ticks = (
                log_timeline()
                .running(
                    ticks_with_state,
                    {"high_mark": (F.max, F.col("timestamp"))},
                    include_current=False,
                )
                .filter(F.col("log_offset").isNotNull())
                .withColumn("behind_ms", F.col("high_mark") - F.col("timestamp"))
                .withColumn(
                    "arrival",
                    F.when(F.col("behind_ms") > self.allowance_ms, "late").otherwise(
                        "on_time"
                    ),
                )
            )
            append_once(classified_ticks, self.ticks_path, commit, ["arrival"])
            self.marks.replace(
                ticks_with_state.groupBy("partition_id").agg(
                    F.max("timestamp").alias("timestamp")
                ),
                commit,
            )

    def late(self) -> DataFrame:
        """Return the ticks that exceeded the allowed lateness."""
        return read_parquet_or_empty(
            self.spark, f"{self.ticks_path}/arrival=late", self.schema
        )

    def on_time(self) -> DataFrame:
        """Return the ticks that did not exceed the allowed lateness."""
        return read_parquet_or_empty(
            self.spark, f"{self.ticks_path}/arrival=on_time", self.schema
        )
