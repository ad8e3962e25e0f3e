import pytest

from tests.support import as_message, make_df, make_topic_record
from tickloom.schemas import TOPIC_RECORD
from tickloom.sources.topics import ParquetTopic


class TopicFeeder:
    """Publish test messages to a Parquet-backed topic, one batch at a time."""

    def __init__(self, spark, topic_dir):
        self.spark = spark
        self.topic = ParquetTopic(str(topic_dir))
        self.offset = 0
        self.topic.create(spark)

    def publish(self, *rows, appended_s=0):
        values = [as_message(row) if isinstance(row, dict) else row for row in rows]
        records = [
            make_topic_record(self.offset + n, value, appended_s=appended_s)
            for n, value in enumerate(values)
        ]
        self.offset += len(records)
        self.topic.publish(make_df(self.spark, TOPIC_RECORD, records))
        return self.topic.stream(self.spark)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path / "ticker_topic")


@pytest.fixture
def candle_feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path / "kline_topic")
