"""Query plans for the metric store, panels and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.labels import series_name
from tickloom.jobs import dashboards
from tickloom.jobs.maintenance import open_daily_sample_store, expire_samples
from tickloom.operators import panels, scrapes, series
from tickloom.operators.unions import stack
from tickloom.session import new_scratch_path
from tickloom.sinks.folders import publish_snapshot
from tickloom.sources.scrapes import read_sample_text, write_sample_text
from tickloom.sources.tables import read_table, stream_table, table_path
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.live_dashboards import run_dashboard_service
from tickloom.streaming.metric_ingest import MetricIngest


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scraped samples into a clean store and summarize its contents by series and day."""
    return (
        MetricIngest.in_workspace(spark)
        .run(stream_table(spark, data_dir, "metric_samples"))
        .daily_inventory()
    )


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store samples by date, apply the 15-day retention policy, and count retained and removed rows."""
    samples_df = _read_metric_samples(spark, data_dir)
    store = open_daily_sample_store(spark, new_scratch_path(spark, "sample_store"))
    store.append(samples_df)
    expire_samples(store)
    store.reclaim()
    is_retained = F.col("stage") == "after"
    return (
        stack({"before": samples_df, "after": store.read()}, "stage")
        .groupBy("metric", utc_date(F.unix_millis("ts")).alias("fecha"))
        .agg(
            F.count_if(is_retained).alias("kept"),
            (F.count_if(~is_retained) - F.count_if(is_retained)).alias("removed"),
        )
    )


def metric_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series for the single-value panels."""
    return panels.get_latest_values(_read_metric_samples(spark, data_dir))


def metric_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest value of each series in Prometheus text format and read the files back."""
    path = new_scratch_path(spark, "metric_text")
    write_sample_text(
        series.get_latest_samples(_read_metric_samples(spark, data_dir)), path
    )
    return read_sample_text(spark, path).select(
        "metric", series_name().alias("series"), "ts", "value"
    )


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a target missed two or more scrapes, leaving the alert rules with no data for it."""
    return scrapes.find_scrape_outages(_read_metric_samples(spark, data_dir))


def metric_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample series with different scrape intervals onto a common 15-second grid."""
    return panels.align_to_grid(_read_metric_samples(spark, data_dir))


def price_trend_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of the two main pairs over the last 30 minutes."""
    return panels.price_trend(_read_metric_samples(spark, data_dir))


def pump_dump_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pump and dump alerts raised in the trailing minute, accounting for counter resets."""
    return panels.pump_dump_increase(_read_metric_samples(spark, data_dir))


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages sent per second by topic and pair over the trailing minute."""
    return panels.message_rate(_read_metric_samples(spark, data_dir))


def histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 send latency and batch duration over five minutes from histogram buckets."""
    return panels.latency_p95(_read_metric_samples(spark, data_dir))


def container_cpu_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each container's CPU usage over the trailing minute, as a percentage of one CPU."""
    return panels.container_cpu(_read_metric_samples(spark, data_dir))


def memory_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used memory per container (MB) and free memory per host (GB) over the last hour."""
    return panels.memory_gauges(_read_metric_samples(spark, data_dir))


def host_cpu_busy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent utilization averaged across each host's CPUs, with its colour band."""
    return panels.host_cpu(_read_metric_samples(spark, data_dir))


def host_disk_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent usage of each host's root file system, with its colour band."""
    return panels.host_disk(_read_metric_samples(spark, data_dir))


def host_network_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes received and sent per second by device, excluding loopback and container bridges."""
    return panels.host_network(_read_metric_samples(spark, data_dir))


def market_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the market dashboard's nine panels for the last 30 minutes and return the serving tables."""
    topics = ParquetTopic(table_path(data_dir, "ticker_topic")), ParquetTopic(
        table_path(data_dir, "kline_topic")
    )
    dashboard_df = dashboards.refresh_market(
        _read_metric_samples(spark, data_dir), topics
    )
    return publish_snapshot(
        dashboard_df, f"{new_scratch_path(spark, 'serving')}/market", ["panel"]
    )


def infra_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the infrastructure dashboard's nine panels for the last hour and return the serving tables."""
    dashboard_df = dashboards.refresh_infrastructure(
        _read_metric_samples(spark, data_dir)
    )
    return publish_snapshot(
        dashboard_df, f"{new_scratch_path(spark, 'serving')}/infra", ["panel"]
    )


def dashboard_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both dashboards from the metric stream and report each panel's data freshness."""
    root_dir = new_scratch_path(spark, "dashboards")
    samples_df = stream_table(spark, data_dir, "metric_samples")
    market_dashboard, infra_dashboard = run_dashboard_service(
        samples_df, f"{root_dir}/serving", f"{root_dir}/checkpoint"
    )
    return market_dashboard.status().unionByName(infra_dashboard.status())
