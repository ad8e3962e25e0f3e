"""Tests for topics. No broker is running, so the Kafka tests check what would be passed to Spark's connector."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    candle,
    list_data_files,
    make_df,
    timestamp_at,
    make_tick,
    collect_tuples,
)
from tickloom.datasets import CANDLES, TICKS
from tickloom.jobs.feed import republish
from tickloom.schemas import KLINE_HISTORY, TICKER_HISTORY, TOPIC_RECORD, enforce_schema
from tickloom.sources.topics import KafkaTopic, ParquetTopic, topic_at

# Dummy broker address.
ADDRESS = "kafka://broker.invalid:9092/market.ticker"


def spy_on_options(monkeypatch, builder_cls) -> dict:
    captured = {}
    monkeypatch.setattr(
        builder_cls, "options", lambda self, **options: captured.update(options) or self
    )
    return captured


def test_parses_topic_addresses():
    assert topic_at(ADDRESS, 500) == KafkaTopic(
        "broker.invalid:9092", "market.ticker", 500
    )
    assert topic_at("hdfs:///topics/ticker") == ParquetTopic("hdfs:///topics/ticker")
    with pytest.raises(ValueError, match="host:port/topic"):
        topic_at("kafka://broker.invalid:9092")


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(
    spark, monkeypatch
):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(b"A", b"{}", "market.ticker", 1, 2**40, timestamp_at(0))], schema
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: kafka_df)
    options = spy_on_options(monkeypatch, DataStreamReader)
    records_df = enforce_schema(
        topic_at(ADDRESS, 500).stream(spark), TOPIC_RECORD, "broker records"
    )
    assert collect_tuples(records_df) == [
        (1, 2**40, "market.ticker", timestamp_at(0), b"A", b"{}")
    ]
    expected_options = {
        "subscribe": "market.ticker",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        options.items() >= {**expected_options, "maxOffsetsPerTrigger": "500"}.items()
    )


def test_kafka_writer_sets_message_key_compression_and_acks(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: sent.extend(self._df.collect())
    )
    options = spy_on_options(monkeypatch, DataFrameWriter)
    republish(
        make_df(spark, TICKER_HISTORY, [make_tick(0, par="Ñ"), make_tick(0, par="")]),
        TICKS,
        topic_at(ADDRESS),
    )
    assert [bytes(message.key) for message in sent] == ["Ñ".encode()]
    assert (
        options.items()
        >= {
            "topic": "market.ticker",
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
        }.items()
    )


def test_parquet_topic_uses_gzip_compression(spark, tmp_path):
    republish(
        make_df(spark, KLINE_HISTORY, [candle(0)]), CANDLES, ParquetTopic(str(tmp_path))
    )
    assert {"".join(file.suffixes[-2:]) for file in list_data_files(tmp_path)} == {
        ".gz.parquet"
    }
