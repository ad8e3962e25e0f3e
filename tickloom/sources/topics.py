"""Message topics backed by either a Kafka broker or a directory of Parquet files.

Both implementations read and publish ``schemas.TOPIC_RECORD`` rows, so jobs can use them interchangeably.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import instant
from tickloom.schemas import TOPIC_RECORD
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty
from tickloom.sources.storage import Location
from tickloom.sources.tables import stream_parquet

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as gzip-compressed Parquet files. Publishing is exactly-once."""

    path: str
    max_files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory so that consumers can start before the first message is published."""
        Location(spark, self.path).make_folder()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the records, starting from the oldest file."""
        return stream_parquet(spark, self.path, TOPIC_RECORD, self.max_files_per_batch)

    def read(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        """Read all records, or only those appended at or after ``since_ms``."""
        records_df = read_parquet_or_empty(spark, self.path, TOPIC_RECORD)
        return (
            records_df
            if since_ms is None
            else records_df.filter(F.col("appended_at") >= instant(F.lit(since_ms)))
        )

    def last_append_ms(self, spark: SparkSession) -> int | None:
        """Return the append time of the latest record, in epoch milliseconds."""
        return self.read(spark).select(F.unix_millis(F.max("appended_at"))).first()[0]

    def publish(self, records_df: DataFrame, commit: Commit | None = None) -> None:
        """Append ``records_df`` unless ``commit`` was already applied."""
        append_once(
            records_df.select(*TOPIC_RECORD.names),
            self.path,
            commit,
            compression="gzip",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires the ``spark-sql-kafka-0-10`` package.

    A new stream starts at the latest offsets and does not fail if records expire before they are read.
    Spark's Kafka sink is not transactional, so a replayed batch is published again (at-least-once).
    """

    servers: str
    name: str
    max_records_per_batch: int | None = None

    def _source_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Split a hot pair's Kafka partition across several tasks to reduce skew.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        options = {**self._source_options(spark), "startingOffsets": "latest"}
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return _as_topic_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        """Read all records retained by the broker, or only those appended at or after ``since_ms``."""
        options = self._source_options(spark)
        if since_ms is not None:
            options |= {
                "startingTimestamp": str(since_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return _as_topic_records(spark.read.format("kafka").options(**options).load())

    def last_append_ms(self, spark: SparkSession) -> int:
        """Return the current time, since the topic is live and finding its latest record would need a full scan."""
        return time.time_ns() // 1_000_000

    def publish(self, records_df: DataFrame, commit: Commit | None = None) -> None:
        """Publish the records' keys and values; Kafka assigns their partitions and offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
        }
        messages_df = records_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        messages_df.write.format("kafka").mode("append").options(
            topic=self.name, **options
        ).save()


Topic = ParquetTopic | KafkaTopic


def topic_at(address: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for a ``kafka://host:port/name`` address or a directory path.

    ``batch_limit`` caps the micro-batch size, in records for Kafka and in files for a directory.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return ParquetTopic(address, batch_limit)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(servers, name, batch_limit)


def _as_topic_records(kafka_df: DataFrame) -> DataFrame:
    columns = (
        F.col("partition").cast("long"),
        "offset",
        "topic",
        "timestamp",
        "key",
        "value",
    )
    return kafka_df.select(*columns).toDF(*TOPIC_RECORD.names)
