"""Counter and latency metrics for the producer's acknowledged sends, with their dashboard panels and alert.

Sends are counted instead of frames because, during a broker outage, frames keep arriving while nothing is delivered.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.clock import HOUR_US, MINUTE_MS, SECOND_MS, SECOND_US, ceil_to
from tickloom.functions.labels import series_name, with_default_labels
from tickloom.jobs import dashboards
from tickloom.operators.alerts import PRODUCER_SILENT, evaluate_rule
from tickloom.operators.blocks import BLOCK, replicate_to_blocks, steps_in_block
from tickloom.operators.delivery import compute_send_increments
from tickloom.operators.lookups import lookup_join
from tickloom.operators.series import STALE_AFTER_S
from tickloom.operators.stretches import Stretches
from tickloom.operators.timeline import Timeline
from tickloom.schemas import LABELS, METRIC_SAMPLE, STRING, TIMESTAMP, record
from tickloom.session import cached, cut_lineage, run_concurrently
from tickloom.sinks import merges
from tickloom.sinks.append import Commit
from tickloom.sinks.folders import ReplaceableFolder
from tickloom.sinks.tables import SlicedTable
from tickloom.streaming.job import StreamJob

_SCRAPE_INTERVAL_S = metrics.SCRAPE_INTERVALS_S["producer"]
_SCRAPES_PER_BLOCK = 1024


class DeliveryMonitor(StreamJob):
    """Samples the send counters and latency histogram every five seconds, as long as there are recent sends.

    Counters are additive, so each batch appends only its delta for each sample: the running totals of its own sends
    from their send time onward and, at new scrape times, the forward-filled previous value of every series.
    """

    reads = ("send_log",)
    trigger_seconds = _SCRAPE_INTERVAL_S

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] = metrics.PRODUCER_TARGET,
    ):
        super().__init__(spark, output, checkpoint)
        self.target = target
        schema = record(METRIC_SAMPLE, series=STRING)
        timestamp_ms = F.unix_millis("ts")
        store_path = f"{output}/metric_store"
        self.samples = SlicedTable(
            spark,
            store_path,
            schema,
            timestamp_ms,
            10 * MINUTE_MS,
            merge=merges.summed_samples,
        )
        self.send_times = SlicedTable(
            spark, f"{output}/send_times", record(ts=TIMESTAMP), timestamp_ms
        )
        self.panels = ReplaceableFolder(spark, f"{output}/panels")
        self.alerts = ReplaceableFolder(spark, f"{output}/silence_alerts")

    def prepare(self, send_log: DataFrame) -> DataFrame:
        return send_log.withColumn("send_error", F.left("send_error", F.lit(1)))

    def store(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            batch_times = batch.select(
                ceil_to(F.unix_micros("sent_at"), _SCRAPE_INTERVAL_S * SECOND_US).alias(
                    "t"
                )
            ).distinct()
            earliest_us, latest_us = batch_times.select(F.min("t"), F.max("t")).first()
            if latest_us is None:
                return
            if not self.samples.has_applied(commit):
                prev_horizon_us = self.samples.manifest().notes.get(
                    "horizon_us", earliest_us - 1
                )
                scrape_times = cut_lineage(
                    self._scrape_times(
                        batch_times,
                        min(earliest_us, prev_horizon_us),
                        prev_horizon_us,
                        max(latest_us, prev_horizon_us),
                    )
                )
                deltas = run_concurrently(
                    self.spark,
                    [
                        partial(self._added, batch, scrape_times),
                        partial(self._carried, scrape_times),
                    ],
                )
                summed_deltas = merges.summed_samples(
                    reduce(DataFrame.unionByName, deltas)
                )
                self.samples.append(
                    summed_deltas,
                    commit,
                    {"horizon_us": max(latest_us, prev_horizon_us)},
                )
            # Write the send times after the samples, so a replay still treats this batch's scrape times as new.
            write_send_times = partial(
                self.send_times.append,
                batch_times.select(F.timestamp_micros("t").alias("ts")),
                commit,
            )
            run_concurrently(
                self.spark,
                [
                    write_send_times,
                    partial(self._refresh, self.samples.manifest().notes["horizon_us"]),
                ],
            )

    def _scrape_times(
        self,
        batch_times: DataFrame,
        since_us: int,
        prev_horizon_us: int,
        horizon_us: int,
    ) -> DataFrame:
        """Return each scrape time ``t`` with its sequence ``number``.

        For a new scrape time, ``carried_from`` is the latest existing scrape time before it.
        """
        recent_slices = self.send_times.slices(
            since_us // 1000 - STALE_AFTER_S * SECOND_MS
        )
        stored = self.send_times.read(
            self.send_times.slices()[-len(recent_slices) - 1 :]
        )
        sends = stored.select(F.unix_micros("ts").alias("t"), F.lit(True)).union(
            batch_times.select("t", F.lit(False))
        )
        t = F.col("t")
        step = F.lit(_SCRAPE_INTERVAL_S * SECOND_US).cast("long")
        times_until_stale = F.explode(
            F.sequence(t, t + STALE_AFTER_S * SECOND_US - 1, step)
        )
        scrapes = (
            sends.toDF("t", "is_old")
            .withColumn("t", times_until_stale)
            .filter(t <= horizon_us)
        )
        scrape_times = scrapes.groupBy("t").agg(
            F.max(F.col("is_old") & (t <= prev_horizon_us)).alias("is_old")
        )
        running_aggs = {
            "number": (F.sum, F.lit(1)),
            "last_old": (F.max, F.when(F.col("is_old"), t)),
        }
        numbered = Timeline.of([], "t", HOUR_US).running(scrape_times, running_aggs)
        return numbered.select(
            "t",
            "number",
            F.when(~F.col("is_old"), F.col("last_old")).alias("carried_from"),
        )

    def _added(self, sends: DataFrame, scrape_times: DataFrame) -> DataFrame:
        """Return the running totals of ``sends`` alone, forward-filled between changes."""
        scrape_numbers = scrape_times.select("t", "number")
        increments = lookup_join(
            compute_send_increments(sends, _SCRAPE_INTERVAL_S),
            scrape_numbers,
            ["t"],
            ["metric", "label_set"],
        ).drop("t")
        timeline = Timeline.of(["metric", "label_set"], "number", _SCRAPES_PER_BLOCK)
        totals = cut_lineage(
            timeline.running(increments, {"value": (F.sum, F.col("increment"))})
        )
        intervals = timeline.sliding(
            totals, lambda window: {"until": F.lead("number").over(window) - 1}, ahead=1
        )
        with_labels = intervals.withColumn("labels", F.from_json("label_set", LABELS))
        with_series = with_labels.withColumn(
            "labels", with_default_labels(self.target)
        ).withColumn("series", series_name())

        first = F.col("number")
        last = F.coalesce("until", F.lit(scrape_times.count()))
        # Each row can explode into a full block of samples, so AQE must not coalesce these partitions.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        blocks = replicate_to_blocks(
            with_series, first, last, _SCRAPES_PER_BLOCK
        ).repartition(num_partitions, "metric", "series", BLOCK)
        forward_filled = blocks.withColumn(
            "number", steps_in_block(first, last, 1, _SCRAPES_PER_BLOCK)
        )
        samples = lookup_join(
            forward_filled, scrape_numbers, ["number"], ["metric", "series"]
        ).withColumn("ts", F.timestamp_micros("t"))
        return samples.select(*METRIC_SAMPLE.names, "series")

    def _carried(self, scrape_times: DataFrame) -> DataFrame:
        """Forward-fill the stored samples to the new scrape times.

        This is safe because no send from an earlier batch falls between a new scrape time and its ``carried_from``.
        """
        fill_mapping = scrape_times.dropna().select(
            F.timestamp_micros("carried_from").alias("ts"), "t"
        )
        source_ranges = Stretches.of(fill_mapping, F.unix_millis("ts"))
        stored = self.samples.read(
            self.samples.slices_in(source_ranges), source_ranges.hold_instant("ts")
        )
        return (
            stored.join(fill_mapping, "ts")
            .withColumn("ts", F.timestamp_micros("t"))
            .drop("t")
        )

    def _refresh(self, now_us: int) -> None:
        span = dashboards.Span(now_us, dashboards.DELIVERY.span_s)
        with cached(
            self.samples.read(self.samples.slices_in(span.needed()))
        ) as samples:
            run_concurrently(
                self.spark,
                [
                    partial(publish, samples, span)
                    for publish in (self._draw, self._alert)
                ],
            )

    def _draw(self, samples: DataFrame, span: dashboards.Span) -> None:
        self.panels.replace(dashboards.DELIVERY.draw(samples, span), ["panel"])

    def _alert(self, samples: DataFrame, span: dashboards.Span) -> None:
        self.alerts.replace(
            evaluate_rule(
                span.samples(samples, PRODUCER_SILENT.range_s), PRODUCER_SILENT
            )
        )
