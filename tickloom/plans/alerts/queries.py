"""Plans that evaluate alert rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import label
from tickloom.operators import alerts
from tickloom.operators.lag import consumer_lag
from tickloom.session import new_scratch_path
from tickloom.sinks.folders import publish_snapshot
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.alerting import AlertService, AlertTracker

_TIME_COLUMNS = ("active_since", "fired_at", "last_at")


def _write_and_read_alerts(alerts_df: DataFrame, *labels: str) -> DataFrame:
    """Write alerts with their rule, labels and severity, then read them back with ``labels`` as columns."""
    snapshot_df = publish_snapshot(
        alerts_df, new_scratch_path(alerts_df.sparkSession, "alerts")
    )
    return snapshot_df.select("*", *[label(name).alias(name) for name in labels])


def _evaluate_and_store_alerts(
    spark: SparkSession, data_dir: str, rule: alerts.Rule, *labels: str
) -> DataFrame:
    return _write_and_read_alerts(
        alerts.evaluate_rule(read_table(spark, data_dir, "metric_samples"), rule),
        *labels
    )


def alert_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical alerts for consumer groups whose lag exceeded 1000 messages for two minutes."""
    lag_df = consumer_lag(
        read_table(spark, data_dir, "log_offsets"),
        read_table(spark, data_dir, "group_commits"),
    )
    alerts_df = _write_and_read_alerts(
        alerts.evaluate_lag_rule(lag_df), "site_id", "group_name"
    ).withColumnRenamed("peak", "max_lag")
    return alerts_df.select(
        F.col("site_id").cast("long"),
        "group_name",
        *_TIME_COLUMNS,
        "max_lag",
        "severity"
    )


def alert_pump_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for pairs whose pump or dump counter increased in the last five minutes."""
    alerts_df = _evaluate_and_store_alerts(
        spark, data_dir, alerts.PUMP_DUMP, "par", "tipo"
    ).withColumnRenamed("peak", "max_increase")
    return alerts_df.select(
        "series",
        "par",
        "tipo",
        "active_since",
        "last_at",
        "max_increase",
        "severity",
        "summary",
    )


def alert_producer_silent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical alerts where the producer's two-minute message rate stayed at zero for two minutes."""
    alerts_df = _evaluate_and_store_alerts(
        spark, data_dir, alerts.PRODUCER_SILENT, "topic", "par"
    )
    return alerts_df.select("series", "topic", "par", *_TIME_COLUMNS, "severity")


def alert_container_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for platform containers that used over 80% of a CPU for five minutes."""
    return _evaluate_and_store_alerts(spark, data_dir, alerts.CONTAINER_CPU).select(
        "series", *_TIME_COLUMNS, "severity", "summary"
    )


def alert_container_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for platform containers that used over 90% of their memory limit for three minutes."""
    alerts_df = _evaluate_and_store_alerts(spark, data_dir, alerts.CONTAINER_MEMORY)
    return alerts_df.select(
        "series",
        *_TIME_COLUMNS,
        F.col("peak").alias("max_ratio"),
        "severity",
        "summary"
    )


def alert_rules_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five rules as one restartable stream and return its pending, firing and ended alerts."""
    source_dfs = [
        stream_table(spark, data_dir, table)
        for table in ("metric_samples", "log_offsets", "group_commits")
    ]
    alerts_df = AlertService.in_workspace(spark).run(*source_dfs).alerts()
    time_cols = ("active_since", "fired_at", "ended_at")
    return alerts_df.select(
        "rule", "series", "severity", "state", *time_cols, "last_value", "summary"
    )


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silent-producer rule on the metric stream and return each alert's state transitions."""
    tracker = AlertTracker.in_workspace(spark, rules=[alerts.PRODUCER_SILENT])
    return (
        tracker.run(stream_table(spark, data_dir, "metric_samples"))
        .state_changes()
        .drop("rule")
    )
