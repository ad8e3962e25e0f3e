"""Serving tables for the dashboards.

Each dashboard is partitioned by panel and fully overwritten on refresh. A row holds one data point (``series``,
``legend``, ``t``, ``value``, ``band``) and its panel's status: ``range_end``, ``num_samples`` (source samples in the
time range), ``as_of`` (latest sample timestamp) and a ``stale`` flag. Charts contain all points in the range,
single-value panels contain the latest point per series, and empty panels have one row with null point columns.
"""

import datetime
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.bands import ERROR_THRESHOLDS
from tickloom.functions.clock import (
    CLOCK_SKEW_S,
    SECOND_MS,
    SECOND_US,
    ceil_to,
    epoch_us,
    instant,
    is_future,
)
from tickloom.functions.columns import as_column, is_finite, map_lookup
from tickloom.functions.labels import (
    label,
    label_matches,
    label_set,
    render,
    selector,
    series_name,
)
from tickloom.operators import indicators, messages, panels, series
from tickloom.operators.blocks import SlidingWindows
from tickloom.operators.candles import is_closed
from tickloom.operators.stretches import Stretches
from tickloom.operators.unions import stack
from tickloom.operators.versions import greatest_version
from tickloom.schemas import INT, LONG, STRING, record
from tickloom.session import create_literal_df, run_concurrently
from tickloom.sources.topics import Topic

STATUS_COLUMNS = ("panel_id", "range_end", "num_samples", "as_of", "stale")
_INITIAL_LOOKBACK_S = 24 * 3600


@dataclass(frozen=True)
class Span:
    """A dashboard time range of length ``seconds`` ending at ``end_us``, which is None if there is no data."""

    end_us: int | None
    seconds: int

    @classmethod
    def ending(
        cls, now: datetime.datetime | None, samples_df: DataFrame, seconds: int
    ) -> "Span":
        """Create a time range ending at ``now``, or at the latest sample if ``now`` is None."""
        return cls(
            (
                epoch_us(now)
                if now
                else samples_df.select(F.unix_micros(F.max("ts"))).first()[0]
            ),
            seconds,
        )

    @property
    def now(self) -> Column:
        return F.timestamp_micros(F.lit(self.end_us).cast("long"))

    def needed(self) -> Stretches:
        """Return the time range of samples required by the panels, including lookback."""
        if self.end_us is None:
            return Stretches([])
        end_ms = self.end_us // 1000
        return Stretches(
            [
                (
                    end_ms - (self.seconds + panels.QUANTILE_RANGE_S) * SECOND_MS,
                    end_ms + 1,
                )
            ]
        )

    def samples(self, samples_df: DataFrame, lookback_s: int = 0) -> DataFrame:
        """Filter samples to the time range extended back by ``lookback_s``. Supports predicate pushdown."""
        return series.filter_recent_samples(
            samples_df, self.seconds + lookback_s, self.now
        )

    def holds(self, timestamp: Column | str, lookback_s: int = 0) -> Column:
        """Check whether a timestamp falls within the time range extended back by ``lookback_s``."""
        age_us = F.unix_micros(self.now) - F.unix_micros(timestamp)
        return age_us.between(0, (self.seconds + lookback_s) * SECOND_US)


ChartBuilder = Callable[[DataFrame, Span], DataFrame]


@dataclass(frozen=True)
class Panel:
    """A dashboard panel. ``draw`` builds data points from the samples matching the ``sources`` predicate."""

    name: str
    sources: Column
    draw: ChartBuilder


@dataclass(frozen=True)
class Freshness:
    """A panel's sample count within the time range and its latest sample timestamp."""

    num_samples: int = 0
    as_of_us: int | None = None


@dataclass(frozen=True)
class Dashboard:
    """A collection of panels, numbered from 1, covering the last ``span_s`` seconds."""

    name: str
    span_s: int
    refresh_s: int
    panels: Callable[[], Sequence[Panel]]

    def newest(self, samples_df: DataFrame) -> tuple[int | None, dict[str, int | None]]:
        """Return the latest sample timestamp, overall and per panel, in epoch microseconds."""
        ts_us = F.unix_micros("ts")
        overall, *per_panel = samples_df.select(
            F.max(ts_us), *(F.max(F.when(p.sources, ts_us)) for p in self.panels())
        ).first()
        return overall, {
            panel.name: latest_us for panel, latest_us in zip(self.panels(), per_panel)
        }

    def as_of(
        self, samples_df: DataFrame, span: Span, skipped_panels: Container[str] = ()
    ) -> dict[str, int | None]:
        """Return each panel's latest sample timestamp, scanning older data only if a one-day lookback finds none."""
        latest_by_panel = self.newest(span.samples(samples_df, _INITIAL_LOOKBACK_S))[1]
        if missing_panels := [
            p
            for p in self.panels()
            if latest_by_panel[p.name] is None and p.name not in skipped_panels
        ]:
            source_filter = reduce(or_, (panel.sources for panel in missing_panels))
            fallback_by_panel = self.newest(
                samples_df.filter(source_filter & (F.col("ts") <= span.now))
            )[1]
            latest_by_panel |= {
                panel.name: fallback_by_panel[panel.name] for panel in missing_panels
            }
        return latest_by_panel

    def draw(
        self,
        samples_df: DataFrame,
        span: Span,
        as_of_us: Mapping[str, int | None] | None = None,
        elsewhere: Mapping[str, tuple[DataFrame, Freshness]] | None = None,
    ) -> DataFrame:
        """Build the serving table.

        ``as_of_us`` is computed from ``samples_df`` if not provided. ``elsewhere`` overrides panel data by name.
        """
        all_panels, as_of_us = self.panels(), as_of_us or self.as_of(
            samples_df, span, elsewhere or ()
        )
        panel_names = F.array_compact(
            F.array(*(F.when(panel.sources, panel.name) for panel in all_panels))
        )
        in_span_df = span.samples(samples_df).select(
            "metric", "labels", "ts", F.explode(panel_names).alias("panel")
        )
        counts = dict(
            in_span_df.withColumn("labels", label_set())
            .distinct()
            .groupBy("panel")
            .count()
            .collect()
        )
        panel_data = {
            p.name: (
                p.draw(samples_df.filter(p.sources), span),
                Freshness(counts.get(p.name, 0), as_of_us.get(p.name)),
            )
            for p in all_panels
        } | dict(elsewhere or {})

        schema = record(panel=STRING, panel_id=INT, num_samples=LONG, as_of_us=LONG)
        rows = [
            (name, i, freshness.num_samples, freshness.as_of_us)
            for i, (name, (_, freshness)) in enumerate(panel_data.items(), 1)
        ]
        is_recent = (
            F.unix_micros(span.now) - F.col("as_of_us")
            <= series.STALE_AFTER_S * SECOND_US
        )
        status_exprs = {
            "range_end": span.now,
            "as_of": F.timestamp_micros("as_of_us"),
            "stale": ~is_recent.eqNullSafe(True),
        }
        status_df = (
            create_literal_df(samples_df.sparkSession, schema, rows)
            .withColumns(status_exprs)
            .select("panel", *STATUS_COLUMNS)
        )
        return status_df.join(
            stack(
                {name: points_df for name, (points_df, _) in panel_data.items()},
                "panel",
            ),
            "panel",
            "left",
        )


def filter_valid_samples(
    samples_df: DataFrame, now: datetime.datetime | None = None
) -> DataFrame:
    """Keep samples with a finite value and a timestamp up to ``now`` (default: current time plus clock skew)."""
    return samples_df.filter(
        is_finite("value") & (F.col("ts") <= now if now else ~is_future("ts"))
    )


def refresh_infrastructure(
    samples_df: DataFrame, now: datetime.datetime | None = None
) -> DataFrame:
    """Build the infrastructure dashboard for the hour ending at ``now`` (default: the latest sample)."""
    samples_df = filter_valid_samples(samples_df, now)
    return INFRASTRUCTURE.draw(
        samples_df, Span.ending(now, samples_df, INFRASTRUCTURE.span_s)
    )


def refresh_market(
    samples_df: DataFrame,
    topics: tuple[Topic, Topic] | None = None,
    now: datetime.datetime | None = None,
    pairs: Mapping[str, str] = panels.LEAD_PAIRS,
) -> DataFrame:
    """Build the market dashboard for the 30 minutes ending at ``now`` (default: the latest sample).

    Indicators are read from their gauges, or computed from recent records if the ticker and candle ``topics``
    are provided. In that case, if ``now`` is omitted, each indicator ends at its topic's last append time and
    is marked stale if it lags too far behind the metric samples.
    """
    dashboard = market_dashboard(pairs)
    samples_df = filter_valid_samples(samples_df, now)
    indicator_charts = (
        _build_indicator_charts(samples_df.sparkSession, *topics, now, pairs)
        if topics
        else None
    )
    return dashboard.draw(
        samples_df,
        Span.ending(now, samples_df, dashboard.span_s),
        elsewhere=indicator_charts,
    )


def market_dashboard(pairs: Mapping[str, str] = panels.LEAD_PAIRS) -> Dashboard:
    """Define the market dashboard: prices, trend, indicators, alerts, throughput, volume and latency.

    ``pairs`` maps each tracked trading pair to its legend.
    """

    def build_panels() -> list[Panel]:
        is_tracked_pair = label("par").isin(*pairs)

        def build_trend_chart(samples_df: DataFrame, span: Span) -> DataFrame:
            return _select_chart_columns(
                panels.price_trend(samples_df, span.now, pairs), "legend", "ts", "value"
            )

        def build_indicator_chart(samples_df: DataFrame, span: Span) -> DataFrame:
            return _select_chart_columns(
                panels.get_indicator_trends(samples_df, span.now, pairs),
                "legend",
                "t",
                "value",
                F.col("band"),
            )

        throughput, latency = _delivery_panels()
        return [
            *(
                Panel(
                    f"price_{p.lower()}",
                    selector(metrics.PRICE, par=p),
                    _instant_chart(F.lit(pairs[p])),
                )
                for p in pairs
            ),
            Panel(
                "price_trend",
                selector(metrics.PRICE) & is_tracked_pair,
                build_trend_chart,
            ),
            Panel(
                "sma_5m",
                selector(metrics.MOVING_AVERAGE) & is_tracked_pair,
                build_indicator_chart,
            ),
            Panel(
                "rsi_14",
                selector(metrics.STRENGTH_INDEX) & is_tracked_pair,
                build_indicator_chart,
            ),
            Panel(
                "pump_dump_alerts",
                selector(metrics.PUMP_DUMP_ALERTS),
                _latest_points_chart(
                    _range_chart(panels.pump_dump_increase, "legend", "increase")
                ),
            ),
            throughput,
            Panel(
                "volume_24h", selector(metrics.VOLUME_24H), _instant_chart(label("par"))
            ),
            latency,
        ]

    return Dashboard("market", panels.MARKET_SPAN_S, 5, build_panels)


def _delivery_panels() -> list[Panel]:
    rate_chart = _range_chart(
        panels.message_rate, F.concat_ws(" - ", "topic", "par"), "messages_per_s"
    )
    return [
        Panel("messages_per_s", selector(metrics.MESSAGES_SENT), rate_chart),
        _p95_panel("send_latency_p95", metrics.SEND_LATENCY, "p95 {topic}"),
    ]


def _infrastructure_panels() -> list[Panel]:
    def build_memory_chart(samples_df: DataFrame, span: Span) -> DataFrame:
        return _select_chart_columns(
            panels.memory_gauges(samples_df, span.now), "legend", "ts", "value"
        )

    def compute_host_cpu(samples_df: DataFrame) -> DataFrame:
        return panels.host_cpu(samples_df).withColumn(
            "series", F.concat(F.lit("instance="), "instance")
        )

    has_image = label("image") != ""
    band = F.col("band")
    instance = label("instance")
    disk_filter = selector(metrics.DISK_FREE, metrics.DISK_SIZE, mountpoint="/")
    network_filter = selector(
        metrics.BYTES_RECEIVED, metrics.BYTES_SENT
    ) & ~label_matches("device", panels.HIDDEN_DEVICES)
    container_cpu_chart = _range_chart(panels.container_cpu, "name", "cpu_pct")
    host_cpu_chart = _latest_points_chart(
        _range_chart(compute_host_cpu, "instance", "busy_pct", band)
    )
    network_chart = _range_chart(
        panels.host_network, F.concat_ws(" ", "direction", "device"), "bytes_per_s"
    )
    return [
        Panel(
            "container_cpu_pct",
            selector(metrics.CONTAINER_CPU) & has_image,
            container_cpu_chart,
        ),
        Panel(
            "container_mb",
            selector(metrics.CONTAINER_MEMORY) & has_image,
            build_memory_chart,
        ),
        Panel("host_cpu_pct", selector(metrics.HOST_CPU, mode="idle"), host_cpu_chart),
        Panel(
            "host_free_gb",
            selector(metrics.HOST_FREE_MEMORY),
            _latest_points_chart(build_memory_chart),
        ),
        Panel(
            "disk_used_pct",
            disk_filter,
            _latest_points_chart(
                _range_chart(panels.host_disk, "instance", "used_pct", band)
            ),
        ),
        Panel("network_bytes_per_s", network_filter, network_chart),
        Panel("batches_total", selector(metrics.BATCHES), _instant_chart(instance)),
        _p95_panel("batch_duration_p95", metrics.BATCH_DURATION, "p95 {instance}"),
        Panel(
            "socket_errors",
            selector(metrics.SOCKET_ERRORS),
            _instant_chart(instance, ERROR_THRESHOLDS.colour(F.col("value"))),
        ),
    ]


INFRASTRUCTURE = Dashboard(
    "infra", panels.INFRASTRUCTURE_SPAN_S, 10, _infrastructure_panels
)
DELIVERY = Dashboard("delivery", panels.MARKET_SPAN_S, 5, _delivery_panels)


def _select_chart_columns(
    df: DataFrame,
    legend: Column | str,
    timestamp: Column | str,
    value_column: str,
    band: Column | None = None,
) -> DataFrame:
    columns = (
        "series",
        as_column(legend),
        as_column(timestamp),
        value_column,
        F.lit(band).cast("string"),
    )
    return df.select(*columns).toDF("series", "legend", "t", "value", "band")


def _range_chart(
    query: Callable[[DataFrame], DataFrame],
    legend: Column | str,
    value_column: str,
    band: Column | None = None,
    lookback_s: int = panels.RATE_RANGE_S,
) -> ChartBuilder:
    def build_chart(samples_df: DataFrame, span: Span) -> DataFrame:
        return _select_chart_columns(
            query(span.samples(samples_df, lookback_s)).filter(span.holds("t")),
            legend,
            "t",
            value_column,
            band,
        )

    return build_chart


def _latest_points_chart(build_chart: ChartBuilder) -> ChartBuilder:
    return lambda samples_df, span: greatest_version(
        build_chart(samples_df, span), ["series", "legend"], ["t", "value", "band"]
    )


def _instant_chart(legend: Column, band: Column | None = None) -> ChartBuilder:
    def build_chart(samples_df: DataFrame, span: Span) -> DataFrame:
        latest_df = series.latest(
            span.samples(samples_df), series=series_name(), legend=legend
        )
        return _select_chart_columns(latest_df, "legend", "ts", "value", band)

    return build_chart


def _p95_panel(name: str, histogram: str, legend_template: str) -> Panel:
    def compute_p95(buckets_df: DataFrame) -> DataFrame:
        return panels.latency_p95(buckets_df, legend=render(legend_template))

    p95_chart = _range_chart(
        compute_p95, "legend", "p95", lookback_s=panels.QUANTILE_RANGE_S
    )
    return Panel(name, selector(f"{histogram}_bucket"), _latest_points_chart(p95_chart))


def _build_indicator_charts(
    spark: SparkSession,
    ticker_topic: Topic,
    kline_topic: Topic,
    now: datetime.datetime | None,
    pairs: Mapping[str, str],
) -> dict[str, tuple[DataFrame, Freshness]]:
    """Build SMA and RSI charts for ``pairs``, with a point at each window end, including the next window to close."""

    def build_chart(
        topic: Topic,
        decode,
        compute_indicator,
        windows: SlidingWindows,
        value_column: str,
        band: Column | None,
    ):
        end_ms = epoch_us(now) // 1000 if now else topic.last_append_ms(spark) or 0
        span = Span(end_ms * 1000, panels.MARKET_SPAN_S)
        lookback_s = windows.size_ms // SECOND_MS
        records_df = topic.read(
            spark,
            since_ms=end_ms - (span.seconds + lookback_s + CLOCK_SKEW_S) * SECOND_MS,
        )
        input_filter = F.col("par").isin(*pairs) & span.holds(
            instant("timestamp"), lookback_s
        )
        decoded_df = decode(messages.prefilter_by_pairs(records_df, pairs)).filter(
            input_filter
        )
        window_end = F.unix_millis("window_start") + windows.size_ms
        is_in_range = window_end.between(
            end_ms - span.seconds * SECOND_MS,
            ceil_to(F.lit(end_ms + 1), windows.slide_ms),
        )
        points_df = (
            compute_indicator(decoded_df)
            .filter(is_in_range)
            .withColumn("series", F.concat(F.lit("par="), "par"))
        )
        freshness = decoded_df.select(
            F.count_if(span.holds(instant("timestamp"))), F.max("timestamp") * 1000
        ).first()
        return _select_chart_columns(
            points_df,
            map_lookup(pairs, F.col("par")),
            instant(window_end),
            value_column,
            band,
        ), Freshness(*freshness)

    def decode_ticks(records_df: DataFrame) -> DataFrame:
        return messages.ticks(records_df, "precio", "volumen")

    def decode_closed_candles(records_df: DataFrame) -> DataFrame:
        return messages.candles(records_df, "cerrada", "open", "close").filter(
            is_closed()
        )

    sma_task = partial(
        build_chart,
        ticker_topic,
        decode_ticks,
        indicators.sliding_average,
        indicators.SMA_WINDOWS,
        "sma_5m",
        None,
    )
    rsi_task = partial(
        build_chart,
        kline_topic,
        decode_closed_candles,
        indicators.sliding_strength,
        indicators.RSI_WINDOWS,
        "rsi",
        F.col("band"),
    )
    return dict(
        zip(["sma_5m", "rsi_14"], run_concurrently(spark, [sma_task, rsi_task]))
    )
