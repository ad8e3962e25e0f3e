"""Batch feed jobs: reprocess archived frames and backfill a topic from its history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.datasets import CANDLES, TICKS, Dataset
from tickloom.functions.market import has_pair
from tickloom.operators import frames
from tickloom.operators.messages import encode
from tickloom.session import cached
from tickloom.sinks.folders import publish_snapshot
from tickloom.sources.topics import Topic

_DECODERS_BY_DATASET = {
    TICKS.name: frames.frame_ticks,
    CANDLES.name: frames.frame_candles,
}


def reprocess_frames(
    archive_df: DataFrame, dataset: Dataset, output_path: str
) -> DataFrame:
    """Decode a dataset's archived frames, write and return the typed records, and quarantine invalid events."""
    with cached(
        frames.classify_frames(archive_df).filter(F.col("tipo") == dataset.name)
    ) as events_df:
        publish_snapshot(
            frames.get_rejected_frames(events_df),
            f"{output_path}/quarantine/{dataset.name}",
            ["reason"],
        )
        return publish_snapshot(
            _DECODERS_BY_DATASET[dataset.name](events_df).drop("received_at"),
            f"{output_path}/{dataset.name}",
        )


def republish(history_df: DataFrame, dataset: Dataset, topic: Topic) -> None:
    """Publish every history row that has a trading pair, in storage order and without a shuffle."""
    offset = F.monotonically_increasing_id()
    now = F.current_timestamp()
    topic.publish(encode(history_df.filter(has_pair()), dataset, offset, now))
