"""Dashboard panel queries that transform metric samples into time series tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.bands import (
    CPU_THRESHOLDS,
    DISK_THRESHOLDS,
    ERROR_THRESHOLDS,
    RSI_THRESHOLDS,
)
from tickloom.functions.clock import SECOND_US
from tickloom.functions.columns import map_lookup
from tickloom.functions.labels import (
    label,
    label_matches,
    render,
    selector,
    series_name,
)
from tickloom.operators import series

# Trading pairs shown on the market dashboard, mapped to their legend labels.
LEAD_PAIRS = {"KORUSDX": "KOR/USDX", "VELUSDX": "VEL/USDX"}

MARKET_SPAN_S = 30 * 60
INFRASTRUCTURE_SPAN_S = 60 * 60
RATE_RANGE_S = 60
QUANTILE_RANGE_S = 300
HIDDEN_DEVICES = "lo|docker.*"


def _step_time() -> Column:
    return F.timestamp_micros("t").alias("t")


def _labels(*names: str) -> dict[str, Column]:
    return {name: label(name) for name in names}


def _one_minute_counter_growth(
    samples: DataFrame, value: Column, **series_keys: Column
) -> DataFrame:
    return series.compute_counter_growth(samples, RATE_RANGE_S, **series_keys).select(
        *series_keys, _step_time(), value
    )


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest sample per series, with a ``stale`` flag and a colour band for socket errors."""
    latest_df = series.latest(samples, metric=F.col("metric"), series=series_name())
    age_us = F.unix_micros(latest_df.select(F.max("ts")).scalar()) - F.unix_micros("ts")
    band = F.when(
        F.col("metric") == metrics.SOCKET_ERRORS,
        ERROR_THRESHOLDS.colour(F.col("value")),
    )
    return latest_df.withColumns(
        {"stale": age_us > series.STALE_AFTER_S * SECOND_US, "band": band}
    )


def align_to_grid(samples: DataFrame) -> DataFrame:
    """Resample all series to the evaluation grid, regardless of scrape interval. Gaps are not filled."""
    return series.resample(
        samples, metric=F.col("metric"), series=series_name()
    ).withColumn("t", _step_time())


def price_trend(
    samples: DataFrame, now: Column | None = None, pairs: Mapping[str, str] = LEAD_PAIRS
) -> DataFrame:
    """Return the last 30 minutes of price samples for ``pairs``, with their legend labels."""
    prices = series.filter_recent_samples(samples, MARKET_SPAN_S, now).filter(
        selector(metrics.PRICE) & label("par").isin(*pairs)
    )
    return series.deduplicate_samples(
        prices, legend=map_lookup(pairs, label("par")), series=series_name()
    )


def get_indicator_trends(
    samples: DataFrame, now: Column | None = None, pairs: Mapping[str, str] = LEAD_PAIRS
) -> DataFrame:
    """Return the last 30 minutes of SMA and RSI gauges for ``pairs``, with a colour band for RSI."""
    titles = {metrics.MOVING_AVERAGE: "SMA", metrics.STRENGTH_INDEX: "RSI"}
    base_assets = {pair: legend.partition("/")[0] for pair, legend in pairs.items()}
    legend = F.concat_ws(
        " ", map_lookup(titles, F.col("metric")), map_lookup(base_assets, label("par"))
    )
    gauges = series.filter_recent_samples(samples, MARKET_SPAN_S, now).filter(
        selector(*titles) & label("par").isin(*pairs)
    )
    series_keys = {
        "metric": F.col("metric"),
        "series": series_name(),
        "par": label("par"),
        "legend": legend,
    }
    band = F.when(
        selector(metrics.STRENGTH_INDEX), RSI_THRESHOLDS.colour(F.col("value"))
    )
    return (
        series.deduplicate_samples(gauges, **series_keys)
        .withColumnRenamed("ts", "t")
        .withColumn("band", band)
    )


def pump_dump_increase(samples: DataFrame) -> DataFrame:
    """Count the pump and dump alerts raised in the trailing minute, per pair and alert type."""
    counters = samples.filter(selector(metrics.PUMP_DUMP_ALERTS))
    return _one_minute_counter_growth(
        counters,
        F.col("increase"),
        series=series_name(),
        legend=render("{par} - {tipo}"),
    )


def message_rate(samples: DataFrame) -> DataFrame:
    """Compute messages sent per second over the trailing minute, per topic and pair."""
    counters = samples.filter(selector(metrics.MESSAGES_SENT))
    rate = F.col("rate").alias("messages_per_s")
    return _one_minute_counter_growth(
        counters, rate, series=series_name(), **_labels("topic", "par")
    )


def latency_p95(samples: DataFrame, **extra_keys: Column) -> DataFrame:
    """Estimate the 95th percentile of each histogram over the trailing five minutes."""
    series_keys = {"metric": F.col("metric"), "series": series_name(), **extra_keys}
    buckets = samples.filter(F.col("metric").endswith("_bucket"))
    quantiles = series.histogram_quantile(
        buckets, 0.95, QUANTILE_RANGE_S, **series_keys
    )
    return quantiles.select(*series_keys, _step_time(), F.col("value").alias("p95"))


def container_cpu(samples: DataFrame) -> DataFrame:
    """Compute container CPU usage over the trailing minute as a percentage of one CPU (can exceed 100)."""
    counters = samples.filter(selector(metrics.CONTAINER_CPU) & (label("image") != ""))
    return _one_minute_counter_growth(
        counters,
        (F.col("rate") * 100).alias("cpu_pct"),
        series=series_name(),
        **_labels("name"),
    )


def memory_gauges(samples: DataFrame, now: Column | None = None) -> DataFrame:
    """Return used memory per container (MB) and free memory per host (GB) for the last hour."""
    is_container = selector(metrics.CONTAINER_MEMORY) & (label("image") != "")

    def choose_by_source(
        container_value: Column | str | int, host_value: Column | str | int
    ) -> Column:
        return F.when(is_container, container_value).otherwise(host_value)

    gauges = series.filter_recent_samples(samples, INFRASTRUCTURE_SPAN_S, now).filter(
        is_container | selector(metrics.HOST_FREE_MEMORY)
    )
    return series.deduplicate_samples(
        gauges.withColumn("value", F.col("value") / choose_by_source(1024**2, 1024**3)),
        panel=choose_by_source("container_mb", "host_free_gb"),
        series=series_name(),
        legend=choose_by_source(label("name"), label("instance")),
    )


def host_cpu(samples: DataFrame) -> DataFrame:
    """Compute host CPU utilisation over the trailing minute as 100 minus the mean idle percentage."""
    idle_counters = samples.filter(selector(metrics.HOST_CPU, mode="idle"))
    return (
        _one_minute_counter_growth(
            idle_counters, F.col("rate"), series=series_name(), **_labels("instance")
        )
        .groupBy("instance", "t")
        .agg(
            F.count("*").alias("num_cpus"),
            (100 - 100 * F.avg("rate")).alias("busy_pct"),
        )
        .withColumn("band", CPU_THRESHOLDS.colour(F.round("busy_pct", 6)))
    )


def host_disk(samples: DataFrame, mountpoint: str = "/") -> DataFrame:
    """Compute each host's disk usage percentage at ``mountpoint``; null if the file system size is 0."""
    mount_samples = samples.filter(label("mountpoint") == mountpoint)
    sizes = series.align_metrics(
        mount_samples,
        metrics.DISK_FREE,
        metrics.DISK_SIZE,
        series=series_name(),
        **_labels("instance"),
    )
    used_pct = 100 - F.try_divide("left", "right") * 100
    band = DISK_THRESHOLDS.colour(F.round(used_pct, 6))
    return sizes.select(
        "series",
        "instance",
        _step_time(),
        used_pct.alias("used_pct"),
        band.alias("band"),
    )


def host_network(samples: DataFrame, hidden_devices: str = HIDDEN_DEVICES) -> DataFrame:
    """Compute bytes received and sent per second for each device not matching ``hidden_devices``."""
    network_filter = selector(
        metrics.BYTES_RECEIVED, metrics.BYTES_SENT
    ) & ~label_matches("device", hidden_devices)
    return _one_minute_counter_growth(
        samples.filter(network_filter),
        F.col("rate").alias("bytes_per_s"),
        direction=F.when(selector(metrics.BYTES_RECEIVED), "recv").otherwise("send"),
        series=series_name(),
        **_labels("instance", "device"),
    )
