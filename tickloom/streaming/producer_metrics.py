"""Producer gauges and counters, updated continuously from the feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.datasets import DATASETS, TICKS
from tickloom.functions.columns import map_lookup
from tickloom.functions.labels import sample, with_default_labels
from tickloom.operators import frames
from tickloom.operators.watchlists import parse_watchlist
from tickloom.sinks.append import Commit
from tickloom.sinks.journal import get_metrics_journal
from tickloom.streaming.job import StreamJob, append_stateful, with_heartbeat


class ProducerMetrics(StreamJob):
    """Tracks each pair's last received price, 24-hour volume and message count per topic, plus socket errors.

    The state store holds one row per topic and pair, plus a null-keyed row for errors. Like a
    scrape, every batch samples all of them. Use the same ``watchlist`` as the producer.

    Spark does not run a batch without input, so a stalled feed would also stop the samples, leaving the
    stalled-counter alert rule with no data. With ``heartbeat``, every trigger runs a batch.
    This setting must not change for a checkpoint.

    Messages are counted when they are accepted. To detect a broker that stops acknowledging them, run
    ``DeliveryMonitor`` on the send log.
    """

    reads = ("feed_frames",)
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        watchlist: str | None = None,
        heartbeat: bool = False,
        target: Mapping[str, str] = metrics.PRODUCER_TARGET,
    ):
        super().__init__(spark, output, checkpoint)
        self.heartbeat = heartbeat
        self.target = target
        self.pairs = None if watchlist is None else parse_watchlist(watchlist)
        self.samples = get_metrics_journal(spark, output)

    def prepare(self, feed_frames: DataFrame) -> DataFrame:
        topics = {name: dataset.topic for name, dataset in DATASETS.items()}
        quote = F.struct("received_at", "frame_id", "close", "volumen")
        messages = (
            frames.classify_frames(feed_frames, self.pairs)
            .filter(F.col("outcome") == frames.SENT)
            .select(
                map_lookup(topics, F.col("tipo")).alias("topic"),
                "par",
                quote.alias("quote"),
            )
        )
        errors = feed_frames.filter(F.col("socket_error").isNotNull()).select(
            "socket_error"
        )
        events = messages.unionByName(errors, allowMissingColumns=True)
        events = with_heartbeat(events) if self.heartbeat else events
        total = F.count("quote") + F.count("socket_error")
        return events.groupBy("topic", "par").agg(
            total.alias("total"), F.max("quote").alias("quote")
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        now = F.current_timestamp()
        topic = F.col("topic")
        pair = F.col("par")
        messages_sent = sample(
            metrics.MESSAGES_SENT, now, "total", topic=topic, par=pair
        )
        price = sample(metrics.PRICE, now, F.zeroifnull("quote.close"), par=pair)
        volume = sample(
            metrics.VOLUME_24H, now, F.zeroifnull("quote.volumen"), par=pair
        )
        samples = (
            F.when(topic.isNull(), F.array(sample(metrics.SOCKET_ERRORS, now, "total")))
            .when(topic == TICKS.topic, F.array(messages_sent, price, volume))
            .otherwise(F.array(messages_sent))
        )
        labelled_samples = batch.select(F.inline(samples)).withColumn(
            "labels", with_default_labels(self.target)
        )
        append_stateful(labelled_samples, self.samples, commit)
