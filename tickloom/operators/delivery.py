"""Ingestion pipeline health metrics: producer sends, topic offsets and micro-batches."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.datasets import CANDLES, TICKS
from tickloom.functions.clock import HOUR_US, SECOND_US, ceil_to, floor_to, hour_start
from tickloom.functions.columns import is_finite, sum_columns
from tickloom.functions.labels import label, label_set, sample, selector
from tickloom.operators.frames import classify_frames, frame_ticks
from tickloom.operators.quantiles import nearest_rank, compute_value_ranks
from tickloom.operators.series import (
    format_bucket_bound,
    cumulative_histogram,
    get_latest_samples,
)
from tickloom.operators.timeline import Timeline
from tickloom.operators.versions import greatest_version

OFFSETS_PER_CHUNK = 2**14

STREAM_KEY = ("site_id", "query_name")


def _is_successful_send() -> Column:
    return F.col("send_error").isNull()


def log_timeline() -> Timeline:
    """Return a timeline that orders each topic partition's records by offset."""
    return Timeline.of(["partition_id"], "log_offset", OFFSETS_PER_CHUNK)


def producer_samples(frames: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the producer's final gauges and counters, each timestamped with the last event it reflects."""
    pair = F.col("par")
    latest_ticks = greatest_version(
        frame_ticks(classify_frames(frames)),
        ["par"],
        ["received_at", "frame_id", "precio", "volumen"],
    )
    gauges = F.array(
        sample(metrics.PRICE, "received_at", "precio", par=pair),
        sample(metrics.VOLUME_24H, "received_at", "volumen", par=pair),
    )
    last_frame_at = F.coalesce(F.max("received_at"), F.current_timestamp())
    errors = frames.agg(
        sample(metrics.SOCKET_ERRORS, last_frame_at, F.count("socket_error")).alias(
            "counter"
        )
    )
    sent_sample = sample(
        metrics.MESSAGES_SENT,
        F.max("sent_at"),
        F.count("*"),
        topic=F.col("topic"),
        par=pair,
    )
    sent_counters = (
        sends.filter(_is_successful_send())
        .groupBy("topic", "par")
        .agg(sent_sample.alias("counter"))
    )
    counters = errors.select("counter.*").unionByName(sent_counters.select("counter.*"))
    return latest_ticks.select(F.inline(gauges)).unionByName(counters)


def send_counters(
    sends: DataFrame, step_s: int = metrics.SCRAPE_INTERVALS_S["producer"]
) -> DataFrame:
    """Count sent and failed messages per topic, pair and step, with a running total of sent messages."""
    step = floor_to(F.unix_micros("sent_at"), step_s * SECOND_US).alias("step")
    counts = sends.groupBy("topic", "par", step).agg(
        F.count_if(_is_successful_send()).alias("sent"),
        F.count("send_error").alias("failed"),
    )
    totals = Timeline.of(["topic", "par"], "step", HOUR_US).running(
        counts, {"mensajes_total": (F.sum, F.col("sent"))}
    )
    step_start = F.timestamp_micros("step").alias("step_start")
    return totals.select("topic", "par", step_start, "sent", "failed", "mensajes_total")


def compute_send_increments(sends: DataFrame, step_s: int) -> DataFrame:
    """Compute message counter and latency histogram increments from acknowledged sends, per step ending at ``t``."""
    latency = F.when(is_finite("latency_s"), F.col("latency_s"))
    topic = F.col("topic")

    def build_latency_sample(suffix: str, value: Column, **labels: Column) -> Column:
        increment = F.when(F.count(latency) > 0, value)
        return sample(
            f"{metrics.SEND_LATENCY}_{suffix}", "t", increment, topic=topic, **labels
        )

    bounds = (*metrics.SEND_LATENCY_BOUNDS, float("inf"))
    increments = F.array(
        sample(metrics.MESSAGES_SENT, "t", F.count("*"), topic=topic, par=F.col("par")),
        build_latency_sample("count", F.count(latency)),
        build_latency_sample("sum", F.sum(latency)),
        *(
            build_latency_sample(
                "bucket", F.count_if(latency <= b), le=F.lit(format_bucket_bound(b))
            )
            for b in bounds
        ),
    )
    bucketed = sends.filter(_is_successful_send()).withColumn(
        "t", ceil_to(F.unix_micros("sent_at"), step_s * SECOND_US)
    )
    by_pair = (
        bucketed.groupBy("t", "topic", "par")
        .agg(increments.alias("all"))
        .select(F.inline("all"))
    )
    series = by_pair.dropna(subset="value").groupBy(
        "metric", label_set().alias("label_set"), F.col("ts").alias("t")
    )
    return series.agg(F.sum("value").alias("increment"))


def send_latency_histogram(sends: DataFrame) -> DataFrame:
    """Compute the cumulative latency histogram of successful sends per topic."""
    return cumulative_histogram(
        sends.filter(_is_successful_send()),
        ["topic"],
        "latency_s",
        metrics.SEND_LATENCY_BOUNDS,
    )


def compute_send_latency_quantiles(
    sends: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful sends per topic and hour, within ``1 / accuracy`` rank error."""
    hourly = (
        sends.filter(_is_successful_send() & is_finite("latency_s"))
        .groupBy("topic", hour_start("sent_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.max("latency_s").alias("max_s"),
            F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy).alias(
                "estimates"
            ),
        )
    )
    names = ("p50_s", "p95_s", "p99_s")
    return hourly.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(names)}
    ).drop("estimates")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the append times of the adjacent records."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_missing": F.lag("log_offset").over(window) + 1,
            "before_at": F.lag("appended_at").over(window),
        }

    lagged = log_timeline().sliding(
        records.select("partition_id", "log_offset", "appended_at"),
        lag_columns,
        behind=1,
    )
    return lagged.filter(F.col("first_missing") < F.col("log_offset")).select(
        "partition_id",
        "first_missing",
        (F.col("log_offset") - 1).alias("last_missing"),
        (F.col("log_offset") - F.col("first_missing")).alias("lost"),
        "before_at",
        F.col("appended_at").alias("after_at"),
    )


def summarise_decode_outcomes(decoded: DataFrame) -> DataFrame:
    """Return the record count and offset range per partition and outcome (``ok`` or the rejection reason)."""
    return decoded.groupBy(
        "partition_id", F.coalesce("reason", F.lit("ok")).alias("outcome")
    ).agg(
        F.count("*").alias("num_records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's share of its topic's records, its key count and its most frequent key's share.

    Messages are keyed by pair, so adding partitions cannot spread a hot pair. Records with a null key
    count towards their partition but not towards any key. Ties for the top key go to the smallest key.
    """
    has_key = F.col("msg_key").isNotNull()
    record_count = F.sum("count")
    top_key = F.min(F.when(has_key, F.struct(-F.col("count"), "msg_key", "count")))
    return (
        records.groupBy("topic", "partition_id", "msg_key")
        .count()
        .groupBy("topic", "partition_id")
        .agg(
            record_count.alias("num_records"),
            (
                record_count / F.sum(record_count).over(Window.partitionBy("topic"))
            ).alias("share"),
            F.count_if(has_key).alias("num_keys"),
            F.make_valid_utf8(top_key["msg_key"].cast("string")).alias("top_key"),
            (top_key["count"] / record_count).alias("top_key_share"),
        )
    )


def reconcile_ingest_metrics(histories: DataFrame, samples: DataFrame) -> DataFrame:
    """Join the stored row count per ``instance`` and pair to the instance's latest published metrics."""

    def pivot_metric(name: str, condition: Column, data_type: str = "long") -> Column:
        return (
            F.zeroifnull(F.max(F.when(condition, F.col("value"))))
            .cast(data_type)
            .alias(name)
        )

    latest = get_latest_samples(samples).withColumns(
        {name: label(name) for name in ("job", "instance", "par")}
    )
    by_pair = latest.groupBy("instance", "par").agg(
        pivot_metric("registros", selector(metrics.RECORDS)),
        pivot_metric("alertas_pump", selector(metrics.PUMP_DUMP_ALERTS, tipo="pump")),
        pivot_metric("alertas_dump", selector(metrics.PUMP_DUMP_ALERTS, tipo="dump")),
    )
    by_instance = latest.groupBy("job", "instance").agg(
        pivot_metric("microbatches", selector(metrics.BATCHES)),
        pivot_metric(
            "timed_batches", selector(f"{metrics.BATCH_DURATION}_bucket", le="+Inf")
        ),
        pivot_metric(
            "batch_seconds", selector(f"{metrics.BATCH_DURATION}_sum"), "double"
        ),
    )
    row_counts = histories.groupBy("instance", "par").agg(
        F.count("*").alias("stored_rows")
    )
    joined = (
        row_counts.join(by_pair, ["instance", "par"], "left")
        .join(by_instance, "instance", "left")
        .fillna(0)
    )
    return joined.select("job", *joined.drop("job").columns)


def _get_latest_attempts(reports: DataFrame) -> DataFrame:
    """Return each batch's latest attempt. Empty batches have no meaningful duration, so it is set to null."""
    batches = greatest_version(
        reports,
        [*STREAM_KEY, "batch_id"],
        ["started_at", "input_rows", "duration_s"],
        rerun=F.min("started_at") < F.max("started_at"),
    )
    return batches.withColumn(
        "duration_s", F.when(F.col("input_rows") > 0, F.col("duration_s"))
    )


def compute_batch_duration_histogram(reports: DataFrame) -> DataFrame:
    """Compute the cumulative duration histogram of non-empty batches per site and stream."""
    return cumulative_histogram(
        _get_latest_attempts(reports),
        STREAM_KEY,
        "duration_s",
        metrics.BATCH_DURATION_BOUNDS,
    )


def microbatch_health(reports: DataFrame) -> DataFrame:
    """Report total, empty and rerun batches, rows, exact p95 duration and trigger overruns per stream and hour."""
    keys = [*STREAM_KEY, "hour_start"]
    batches = _get_latest_attempts(reports).withColumn(
        "hour_start", hour_start("started_at")
    )
    trigger_s = F.when(
        F.col("query_name") == CANDLES.name, CANDLES.trigger_seconds
    ).otherwise(TICKS.trigger_seconds)
    counts = {
        "batches": F.count("*"),
        "empty_batches": F.count_if(F.col("input_rows") == 0),
        "rerun_batches": F.count_if("rerun"),
        "total_rows": F.sum(F.zeroifnull("input_rows")),
    }
    duration = F.col("duration_s")
    overruns = F.sum(F.when(duration > trigger_s, F.col("occurrences")).otherwise(0))
    return (
        compute_value_ranks(
            batches, keys, "duration_s", F.rint(duration * 10), **counts
        )
        .groupBy(*keys)
        .agg(
            *sum_columns(*counts),
            nearest_rank("duration_s", 95).alias("p95_s"),
            overruns.alias("overruns"),
        )
    )
