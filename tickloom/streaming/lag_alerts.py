"""Consumer lag alerting over streams of polls and commits, evaluated at each poll regardless of the interval."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_US, SECOND_US, floor_to
from tickloom.functions.columns import explode_structs, to_map_column
from tickloom.functions.labels import label_set
from tickloom.operators.alerts import Rule, group_labels
from tickloom.operators.asof import asof_join
from tickloom.operators.lag import (
    GROUP_KEY,
    GROUP_PARTITION_KEY,
    consumer_lag,
    deduplicate_commits,
)
from tickloom.operators.timeline import Timeline
from tickloom.schemas import (
    GROUP_COMMITS,
    LOG_OFFSETS,
    LONG,
    TIMESTAMP,
    record,
    select_fields,
)
from tickloom.session import cut_lineage, run_concurrently
from tickloom.sinks.append import Commit
from tickloom.sinks.tables import RevisedTable, SlicedTable

_LAG_COLS = (*GROUP_KEY, "polled_at", "lag")


class LagAlerts:
    """Stores each consumer group's lag at every poll. A batch recomputes each site from that site's earliest new row.

    Commit and lag rows are partitioned by the time they were superseded, so the state preceding the recomputed
    range is available no matter how long a group has stalled.
    """

    def __init__(self, spark: SparkSession, output: str, rule: Rule):
        self.spark = spark
        self.rule = rule
        superseded_ms = F.unix_millis("superseded_at")
        lag_schema = record(
            select_fields(GROUP_COMMITS, *GROUP_KEY),
            polled_at=TIMESTAMP,
            lag=LONG,
            superseded_at=TIMESTAMP,
        )
        self.polls = SlicedTable(
            spark, f"{output}/polls", LOG_OFFSETS, F.unix_millis("polled_at")
        )
        position_schema = record(GROUP_COMMITS, superseded_at=TIMESTAMP)
        self.positions = RevisedTable(
            spark, f"{output}/positions", position_schema, superseded_ms
        )
        self.lags = RevisedTable(
            spark, f"{output}/consumer_lag", lag_schema, superseded_ms
        )

    def take_in(
        self, polls: DataFrame, commits: DataFrame, alerts: RevisedTable, commit: Commit
    ) -> tuple[DataFrame, DataFrame]:
        """Store the new rows, and return the affected ``alerts`` rows and the breach runs that replace them."""
        event_times = polls.select("site_id", "polled_at").union(
            commits.select("site_id", "committed_at")
        )
        site_cutoffs = cut_lineage(
            event_times.groupBy("site_id").agg(F.min("polled_at").alias("since"))
        )
        since_ms = site_cutoffs.select(F.unix_millis(F.min("since"))).first()[0]
        if since_ms is None:
            return alerts.rows(()), alerts.rows(())

        def filter_affected(df: DataFrame, end_col: str) -> DataFrame:
            return df.join(site_cutoffs, "site_id").filter(
                F.col(end_col).isNull() | (F.col(end_col) >= F.col("since"))
            )

        def read_affected(table: RevisedTable) -> DataFrame:
            return filter_affected(table.rows(table.slices(since_ms)), "superseded_at")

        # All tables are read before any is written, and duplicates count once, so the writes can run in any order.
        positions = read_affected(self.positions)
        lags = read_affected(self.lags)
        all_polls = filter_affected(
            self.polls.read(self.polls.slices(since_ms)).unionByName(polls), "polled_at"
        ).drop("since")
        all_commits = positions.unionByName(commits, allowMissingColumns=True)
        rule_alerts = alerts.rows(
            alerts.slices(since_ms), F.col("rule") == self.rule.name
        )
        affected_alerts = filter_affected(
            rule_alerts.withColumn(
                "site_id", F.col("labels")["site_id"].try_cast("long")
            ),
            "ended_at",
        )

        def write_positions() -> None:
            updated_positions = _with_superseded_at(
                deduplicate_commits(all_commits), GROUP_PARTITION_KEY, "committed_at"
            )
            self.positions.revise(positions, updated_positions, commit)

        def write_lags(updated_lags: DataFrame) -> None:
            self.lags.revise(
                lags, _with_superseded_at(updated_lags, GROUP_KEY, "polled_at"), commit
            )

        def evaluate_rule() -> DataFrame:
            prior_lags = lags.filter("polled_at < since")
            new_lags = consumer_lag(all_polls, all_commits)
            updated_lags = cut_lineage(
                prior_lags.select(*_LAG_COLS).union(new_lags.select(*_LAG_COLS))
            )
            tasks = partial(self._runs, updated_lags, affected_alerts), partial(
                write_lags, updated_lags
            )
            return run_concurrently(self.spark, tasks)[0]

        runs, *_ = run_concurrently(
            self.spark,
            [evaluate_rule, write_positions, partial(self.polls.append, polls, commit)],
        )
        return affected_alerts.select(*alerts.columns), runs

    def _runs(self, lags: DataFrame, alerts: DataFrame) -> DataFrame:
        """Return runs of consecutive breaching polls. An ongoing run is seeded from its first and firing polls."""
        poll_points = lags.withColumn("labels", to_map_column(group_labels())).select(
            label_set().alias("label_set"),
            F.unix_micros("polled_at").alias("t"),
            self.rule.compare(F.col("lag"), self.rule.threshold).alias("breach"),
            "lag",
        )
        alert_times = (
            F.struct(F.unix_micros(name).alias("t"))
            for name in ("active_since", "fired_at")
        )
        seed_points = alerts.select(
            "label_set", "since", explode_structs(*alert_times)
        ).filter(F.col("t") < F.unix_micros("since"))
        points = poll_points.union(
            seed_points.select("label_set", "t", F.lit(True), F.lit(None))
        )

        t, breach = F.col("t"), F.col("breach")
        timeline = Timeline.of(["label_set"], "t", HOUR_US)
        # A run is keyed by the preceding non-breaching poll and includes the non-breaching poll that ends it.
        run_points = timeline.running(
            points, {"calm_at": (F.max, F.when(~breach, t))}, include_current=False
        )
        run_points = cut_lineage(run_points.fillna(-(2**62), ["calm_at"]))
        runs = run_points.groupBy("label_set", "calm_at").agg(
            F.min(F.when(breach, t)).alias("run_first"),
            F.max(F.when(breach, F.struct("t", "lag"))).alias("last"),
            F.timestamp_micros(F.max(F.when(~breach, t))).alias("ended_at"),
        )
        hold_end_us = F.col("run_first") + self.rule.hold_s * SECOND_US
        breaches = (
            run_points.filter(breach).select("label_set", "calm_at", "t").distinct()
        )
        with_fire_time = asof_join(
            runs.dropna(subset="run_first"),
            breaches,
            ["label_set", "calm_at"],
            hold_end_us,
            t,
            HOUR_US,
            True,
        )
        result = with_fire_time.select(
            F.lit(self.rule.name).alias("rule"),
            "label_set",
            "run_first",
            F.col("last.t").alias("run_last"),
            F.col("last.lag").cast("double").alias("last_value"),
            F.timestamp_micros(t).alias("fired_at"),
            "ended_at",
        )
        return cut_lineage(result)


def _with_superseded_at(
    df: DataFrame, keys: tuple[str, ...], time_col: str
) -> DataFrame:
    """Add ``superseded_at``, the timestamp of the next row with the same key."""

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {"superseded_at": F.lead(time_col).over(window)}

    return Timeline(
        keys, [time_col], floor_to(F.unix_micros(time_col), HOUR_US)
    ).sliding(df, build_lead_columns, ahead=1)
