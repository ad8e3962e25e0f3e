"""Streaming evaluation of alert rules."""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS, SECOND_US, is_future
from tickloom.functions.columns import explode_structs, is_finite, map_lookup, named
from tickloom.functions.labels import label_set, selector, series_name
from tickloom.operators.alerts import CONSUMER_LAG, METRIC_RULES, Rule, breach_runs
from tickloom.operators.series import STEP_S, STEP_US
from tickloom.operators.stretches import Stretches
from tickloom.operators.unions import stack
from tickloom.schemas import (
    DOUBLE,
    LABELS,
    LOG_OFFSETS,
    LONG,
    METRIC_SAMPLE,
    STRING,
    TIMESTAMP,
    record,
)
from tickloom.session import cached, cut_lineage, create_empty_df, run_concurrently
from tickloom.sinks.append import Commit, append_once
from tickloom.sinks.tables import RevisedTable, SlicedTable
from tickloom.streaming.job import StreamJob
from tickloom.streaming.lag_alerts import LagAlerts

_SERIES = ["rule", "label_set"]
_BREACH_RUN = record(
    rule=STRING, label_set=STRING, run_first=LONG, run_last=LONG, last_value=DOUBLE
)
_TIMED_BREACH_RUN = record(_BREACH_RUN, fired_at=TIMESTAMP, ended_at=TIMESTAMP)
_ALERT = record(
    _TIMED_BREACH_RUN,
    labels=LABELS,
    series=STRING,
    severity=STRING,
    summary=STRING,
    description=STRING,
    state=STRING,
    active_since=TIMESTAMP,
)
_STATE_CHANGE = record(
    rule=STRING, series=STRING, t=TIMESTAMP, state=STRING, ended_at=TIMESTAMP
)
_LATE_SPAN = record(rule=STRING, label_set=STRING, late_first=LONG, late_last=LONG)
_MAX_TIME_SENTINEL = 2**62

# The stored alerts to retract, and the timestamped breach runs that replace them.
Revision = tuple[DataFrame, DataFrame]


class AlertTracker(StreamJob):
    """Evaluates rules at every step up to the latest sample and tracks the state of each alert.

    An alert is ``pending`` from its first breach and ``firing`` after the rule's hold duration. At the first
    step without a breach it becomes ``resolved`` if it fired, and ``cancelled`` otherwise.

    Each batch evaluates the steps that the event-time clock has passed since the previous batch. A late sample
    triggers re-evaluation of its own series only, and only for steps whose lookback window includes it. Alerts
    are partitioned by end time, so active alerts can be read without scanning older ones.
    """

    reads = ("metric_samples",)
    trigger_seconds = STEP_S

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        rules: Sequence[Rule] = METRIC_RULES,
    ):
        super().__init__(spark, output, checkpoint)
        self.rules = self._described_rules = rules
        sample_time_ms = F.unix_millis("ts")
        self.samples = SlicedTable(
            spark,
            f"{output}/watched_samples",
            METRIC_SAMPLE,
            sample_time_ms,
            10 * MINUTE_MS,
        )
        self.table = RevisedTable(
            spark, f"{output}/alerts", _ALERT, F.unix_millis("ended_at"), DAY_MS
        )
        self.changes = RevisedTable(
            spark,
            f"{output}/state_changes",
            _STATE_CHANGE,
            F.unix_millis("ended_at"),
            DAY_MS,
        )

    def prepare(self, metric_samples: DataFrame) -> DataFrame:
        """Keep only the timestamp of samples that no rule uses, since they can only advance the event-time clock."""
        is_relevant = selector(
            *(metric for rule in self.rules for metric in rule.reads)
        ) & is_finite("value")
        return metric_samples.select(
            "ts", F.when(is_relevant, F.struct(*METRIC_SAMPLE.names)).alias("sample")
        )

    def store(self, batch_df: DataFrame, commit: Commit) -> None:
        if not self.table.has_applied(commit):
            with cached(batch_df):
                clocks, revisions = self._take_in(batch_df, commit)
                before_df, after_df = (
                    reduce(DataFrame.unionByName, dfs) for dfs in zip(*revisions)
                )
                self.table.revise(
                    before_df, self._described(after_df), commit, {"clocks_us": clocks}
                )
        self.changes.revise(
            *map(_get_state_changes, self.table.last_revision()), commit
        )

    def alerts(self) -> DataFrame:
        """Return one row per alert, with its current state."""
        return self.table.rows().drop("label_set", "run_first", "run_last")

    def state_changes(self) -> DataFrame:
        """Return one row per alert state transition."""
        return self.changes.rows().drop("ended_at")

    def _moves_clock(self, rule: Rule) -> Column:
        """Return a predicate for the batch rows that advance the event-time clock of ``rule``."""
        return F.lit(True)

    def _take_in(
        self, batch_df: DataFrame, commit: Commit
    ) -> tuple[dict[str, int], list[Revision]]:
        """Store a batch for this and later evaluations; return each rule's event-time clock and the alert revisions."""
        ts_us = F.unix_micros("ts")

        def get_time_bounds(rule: Rule) -> Column:
            earliest = F.min(
                F.when(F.col("sample.metric").isin(*rule.reads), ts_us)
            ).alias("earliest")
            return F.struct(
                earliest, F.max(F.when(self._moves_clock(rule), ts_us)).alias("newest")
            ).alias(rule.name)

        rule_bounds = (
            batch_df.select(*map(get_time_bounds, self.rules)).first().asDict()
        )
        samples_df = _unpack_struct(batch_df, "sample")
        prev_clocks = self.table.manifest().notes.get("clocks_us", {})
        self.samples.append(samples_df, commit)

        max_times = {
            name: bounds.newest
            for name, bounds in rule_bounds.items()
            if bounds.newest is not None
        }
        clocks = prev_clocks | {
            name: max(ts, prev_clocks.get(name, ts)) for name, ts in max_times.items()
        }
        # The last step that each rule has already evaluated.
        last_steps = dict.fromkeys(rule_bounds, -_MAX_TIME_SENTINEL) | {
            name: ts - ts % STEP_US for name, ts in prev_clocks.items()
        }
        has_late = any(
            bounds.earliest is not None and bounds.earliest <= last_steps[name]
            for name, bounds in rule_bounds.items()
        )
        late_spans_df = (
            cut_lineage(self._late_spans(samples_df, last_steps))
            if has_late
            else create_empty_df(self.spark, _LATE_SPAN)
        )
        new_spans = {
            name: (last_steps[name], clock)
            for name, clock in clocks.items()
            if clock >= last_steps[name] + STEP_US
        }
        return clocks, [self._revision(new_spans, late_spans_df, clocks)]

    def _late_spans(
        self, samples_df: DataFrame, last_steps: Mapping[str, int]
    ) -> DataFrame:
        """Return the span of evaluated steps affected by late samples per rule and series, starting one step early."""
        ts_us = F.unix_micros("ts")

        def get_affected_steps(rule: Rule) -> DataFrame:
            end_us = F.least(
                ts_us + rule.range_s * SECOND_US, F.lit(last_steps[rule.name])
            )
            late_df = samples_df.filter(
                selector(*rule.reads) & (ts_us <= last_steps[rule.name])
            )
            return late_df.select(
                label_set().alias("label_set"),
                _floor_to_step(ts_us - 1).alias("first"),
                _floor_to_step(end_us).alias("last"),
            )

        grouped_spans = stack(
            {rule.name: get_affected_steps(rule) for rule in self.rules}, "rule"
        ).groupBy(*_SERIES)
        return grouped_spans.agg(
            F.min("first").alias("late_first"), F.max("last").alias("late_last")
        )

    def _revision(
        self,
        new_spans: Mapping[str, tuple[int, int]],
        late_spans_df: DataFrame,
        clocks: Mapping[str, int],
    ) -> Revision:
        """Evaluate each rule's new steps and each series' late span, then merge the breach runs with stored ones."""
        new_span_start = self._of_rule(
            {name: first for name, (first, _) in new_spans.items()}, _MAX_TIME_SENTINEL
        )
        clock = self._of_rule(clocks, -_MAX_TIME_SENTINEL)
        lookback_us = max(rule.range_s for rule in self.rules) * SECOND_US
        late_ranges = Stretches.of(
            late_spans_df,
            _micros_to_millis(F.col("late_first") - lookback_us),
            _micros_to_millis(F.col("late_last")),
        )
        new_ranges = [
            ((first - lookback_us) // 1000, last // 1000 + 1)
            for first, last in new_spans.values()
        ]
        scan_ranges = Stretches([*late_ranges.ranges, *new_ranges])

        late_series_df = late_spans_df.groupBy("label_set").agg(
            F.lit(True).alias("is_late")
        )
        stored_samples_df = self.samples.read(
            self.samples.slices_in(scan_ranges)
        ).withColumn("label_set", label_set())
        is_recent = F.unix_millis("ts") >= min(
            (first for first, _ in new_ranges), default=_MAX_TIME_SENTINEL
        )
        samples_df = stored_samples_df.join(late_series_df, "label_set", "left").filter(
            F.col("is_late") | is_recent
        )
        breaches_df = stack(
            {
                rule.name: rule.breaches(samples_df.drop("label_set"))
                for rule in self.rules
            },
            "rule",
        )
        in_scope = F.col("t").between(new_span_start, clock) | F.col("t").between(
            F.col("late_first"), F.col("late_last")
        )
        new_runs_df = breach_runs(
            breaches_df.join(late_spans_df, _SERIES, "left")
            .filter(in_scope)
            .select(*breaches_df.columns)
        )

        first = F.col("run_first")
        last = F.col("run_last")
        stored_alerts_df = self.table.rows(
            self.table.slices(scan_ranges.start) if scan_ranges else ()
        ).join(late_spans_df, _SERIES, "left")
        touches_late_span = (last >= F.col("late_first")) & (
            first <= F.col("late_last") + STEP_US
        )
        affected_df = stored_alerts_df.filter(
            (last >= new_span_start) | touches_late_span
        )
        runs_df = _merge_adjacent_runs(
            _exclude_late_spans(affected_df, new_span_start).unionByName(
                new_runs_df.select(*_BREACH_RUN.names)
            )
        )

        fire_us = first + self._of_rule(
            {rule.name: rule.hold_us for rule in self.rules}, 0
        )
        end_us = last + STEP_US
        times_us = {
            "fired_at": F.when(fire_us <= last, fire_us),
            "ended_at": F.when(end_us <= clock, end_us),
        }
        return affected_df.select(*_ALERT.names), runs_df.withColumns(
            {name: F.timestamp_micros(ts) for name, ts in times_us.items()}
        )

    def _of_rule(self, values: Mapping[str, int], default: int) -> Column:
        values_by_rule = {
            rule.name: values.get(rule.name, default) for rule in self._described_rules
        }
        return map_lookup(values_by_rule, F.col("rule")).cast("long")

    def _described(self, runs_df: DataFrame) -> DataFrame:
        has_fired = F.col("fired_at").isNotNull()
        has_ended = F.col("ended_at").isNotNull()
        state = (
            F.when(has_ended & has_fired, "resolved")
            .when(has_ended, "cancelled")
            .when(has_fired, "firing")
            .otherwise("pending")
        )
        annotations = {
            rule.name: F.struct(*named(rule.annotations("last_value")))
            for rule in self._described_rules
        }
        return runs_df.withColumn("labels", F.from_json("label_set", LABELS)).select(
            "*",
            series_name().alias("series"),
            explode_structs(
                F.coalesce(
                    *(
                        F.when(F.col("rule") == name, fields)
                        for name, fields in annotations.items()
                    )
                )
            ),
            state.alias("state"),
            F.timestamp_micros("run_first").alias("active_since"),
        )


class AlertService(AlertTracker):
    """Evaluates all five rules in one job, deriving consumer lag from polled broker offsets and group commits.

    Each rule's event-time clock advances only on its own inputs, so a source that runs ahead cannot resolve
    another rule's alerts. Rows with future timestamps, relative to ``now`` (the current time by default), are
    quarantined in ``output/quarantine/future``.
    """

    reads = ("metric_samples", "log_offsets", "group_commits")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        rules: Sequence[Rule] = METRIC_RULES,
        lag_rule: Rule = CONSUMER_LAG,
        now: datetime.datetime | None = None,
    ):
        super().__init__(spark, output, checkpoint, rules)
        self.now = now
        self.lag = LagAlerts(spark, output, lag_rule)
        self.future_path = f"{output}/quarantine/future"
        self._described_rules = (*rules, lag_rule)

    def prepare(
        self,
        metric_samples: DataFrame,
        log_offsets: DataFrame,
        group_commits: DataFrame,
    ) -> DataFrame:
        polls_df = log_offsets.select(
            F.col("polled_at").alias("ts"), F.struct(*LOG_OFFSETS.names).alias("poll")
        )
        commits_df = group_commits.select(
            F.col("committed_at").alias("ts"), F.struct("*").alias("position")
        )
        samples_df = super().prepare(metric_samples).filter(F.col("sample").isNotNull())
        return samples_df.unionByName(polls_df, allowMissingColumns=True).unionByName(
            commits_df, allowMissingColumns=True
        )

    def _moves_clock(self, rule: Rule) -> Column:
        return F.col("sample.metric").isin(*rule.reads)

    def _take_in(
        self, batch_df: DataFrame, commit: Commit
    ) -> tuple[dict[str, int], list[Revision]]:
        has_future_ts = is_future("ts", self.now)
        if not batch_df.filter(has_future_ts).isEmpty():
            append_once(batch_df.filter(has_future_ts), self.future_path, commit)
        valid_df = batch_df.filter(~has_future_ts)
        polls_df = _unpack_struct(valid_df, "poll")
        commits_df = _unpack_struct(valid_df, "position")
        process_samples = partial(super()._take_in, valid_df, commit)
        process_lag = partial(
            self.lag.take_in, polls_df, commits_df, self.table, commit
        )
        (clocks, revisions), (before_df, after_df) = run_concurrently(
            self.spark, [process_samples, process_lag]
        )
        return clocks, [
            *revisions,
            (before_df, after_df.select(*_TIMED_BREACH_RUN.names)),
        ]

    def _revision(
        self,
        new_spans: Mapping[str, tuple[int, int]],
        late_spans_df: DataFrame,
        clocks: Mapping[str, int],
    ) -> Revision:
        """Materialize the new runs eagerly so that metric rules are evaluated concurrently with the lag rule."""
        before_df, after_df = super()._revision(new_spans, late_spans_df, clocks)
        return before_df, cut_lineage(after_df)


def _unpack_struct(batch_df: DataFrame, kind: str) -> DataFrame:
    return batch_df.filter(F.col(kind).isNotNull()).select(f"{kind}.*")


def _floor_to_step(time_us: Column) -> Column:
    return time_us - F.pmod(time_us, F.lit(STEP_US))


def _micros_to_millis(time_us: Column) -> Column:
    return F.unix_millis(F.timestamp_micros(time_us))


def _exclude_late_spans(runs_df: DataFrame, new_span_start: Column) -> DataFrame:
    """Keep the segments of each run before its series' late span, and between that span and ``new_span_start``."""
    first = F.col("run_first")
    last = F.least("run_last", new_span_start - STEP_US)
    before_span = first, F.least(last, F.col("late_first") - STEP_US)
    after_span = (
        F.when(
            F.col("late_last").isNotNull(),
            F.greatest(first, F.col("late_last") + STEP_US),
        ),
        last,
    )
    segments = (
        F.struct(start.alias("run_first"), end.alias("run_last"))
        for start, end in (before_span, after_span)
    )
    return runs_df.select(*_SERIES, explode_structs(*segments), "last_value").filter(
        "run_first <= run_last"
    )


def _merge_adjacent_runs(parts: DataFrame) -> DataFrame:
    """Merge run segments on consecutive steps into a single run."""
    series_window = Window.partitionBy(*_SERIES).orderBy("run_first")
    is_adjacent = F.lag("run_last").over(series_window) + STEP_US == F.col("run_first")
    with_starts_df = parts.withColumn(
        "opens", F.when(is_adjacent, None).otherwise(F.col("run_first"))
    )
    grouped_runs = with_starts_df.withColumn(
        "run_first", F.max("opens").over(series_window)
    ).groupBy(*_SERIES, "run_first")
    return grouped_runs.agg(
        F.max("run_last").alias("run_last"),
        F.max_by("last_value", "run_last").alias("last_value"),
    )


def _get_state_changes(alerts: DataFrame) -> DataFrame:
    """Expand alerts into state transitions. Without a hold duration, an alert fires immediately and skips pending."""
    transitions = (
        (F.nullif("active_since", "fired_at"), F.lit("pending")),
        (F.col("fired_at"), F.lit("firing")),
        (F.col("ended_at"), F.col("state")),
    )
    transition_array = F.array(
        *[F.struct(ts.alias("t"), state.alias("state")) for ts, state in transitions]
    )
    return alerts.select(
        "rule", "series", F.inline(transition_array), "ended_at"
    ).filter(F.col("t").isNotNull())
