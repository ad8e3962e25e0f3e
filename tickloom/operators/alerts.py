"""The five alert rules and their evaluation.

A rule finds the evaluation times at which a series breaches its threshold. A run of consecutive
breaches is one alert: pending from the first breach, firing once the rule's hold duration has elapsed.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.clock import HOUR_US, SECOND_US
from tickloom.functions.columns import to_map_column, named
from tickloom.functions.labels import label, label_set, render, selector, series_name
from tickloom.operators import series
from tickloom.operators.asof import asof_join
from tickloom.operators.lag import GROUP_KEY, LAG_LIMIT
from tickloom.operators.timeline import Timeline
from tickloom.schemas import LABELS


@dataclass(frozen=True)
class Rule:
    """An alert rule. Use ``dataclasses.replace`` to override its threshold, range or hold duration.

    ``measure`` computes a ``value`` per ``label_set`` and step ``t`` from the metrics in ``reads``, with a
    lookback of at most ``range_s``. A step is a breach if ``compare(value, threshold)`` is true. ``summary`` and
    ``description`` accept label placeholders in braces, and the description also accepts ``{value}``. The lag
    rule reads no samples: it uses the consumer lag recorded at each broker poll.
    """

    name: str
    severity: str
    threshold: float
    hold_s: int
    summary: str
    description: str
    compare: Callable[[Column, float], Column] = operator.gt
    reads: tuple[str, ...] = ()
    measure: Callable[[DataFrame, int], DataFrame] | None = None
    range_s: int = 0

    @property
    def hold_us(self) -> int:
        """The hold duration in microseconds, rounded up to whole evaluation steps."""
        return -(-self.hold_s * SECOND_US // series.STEP_US) * series.STEP_US

    def breaches(self, samples: DataFrame) -> DataFrame:
        """Return the ``label_set``, ``t`` and ``value`` of every threshold breach."""
        values_df = self.measure(samples.filter(selector(*self.reads)), self.range_s)
        return values_df.filter(self.compare(F.col("value"), self.threshold)).select(
            "label_set", "t", "value"
        )

    def annotations(self, value_col: str) -> dict[str, Column]:
        """Build the ``severity``, ``summary`` and ``description`` columns from ``labels`` and ``value_col``."""
        formatted_value = F.call_function(
            "format_number", F.col(value_col), F.lit("0.##")
        )
        return {
            "severity": F.lit(self.severity),
            "summary": render(self.summary),
            "description": render(self.description, value=formatted_value),
        }


def _filter_project_containers(samples: DataFrame) -> DataFrame:
    return samples.filter(label(metrics.PROJECT_LABEL) == metrics.OWN_PROJECT)


def _increase(samples: DataFrame, range_s: int) -> DataFrame:
    return series.compute_counter_growth(
        samples, range_s, label_set=label_set()
    ).withColumnRenamed("increase", "value")


def _cpu_percent(samples: DataFrame, range_s: int) -> DataFrame:
    rates_df = series.compute_counter_growth(
        _filter_project_containers(samples), range_s, label_set=label_set()
    )
    return rates_df.withColumn("value", F.round(F.col("rate") * 100, 6))


def _memory_usage_ratio(samples: DataFrame, _range_s: int) -> DataFrame:
    """Compute memory usage as a fraction of the limit, skipping unlimited containers (a limit of 0)."""
    usage_df = series.align_metrics(
        _filter_project_containers(samples),
        metrics.CONTAINER_MEMORY,
        metrics.CONTAINER_MEMORY_LIMIT,
        label_set=label_set(),
    )
    return usage_df.filter(F.col("right") > 0).withColumn(
        "value", F.try_divide("left", "right")
    )


# Built-in alert rules. Their messages are in Spanish, like the stored column names.
CONSUMER_LAG = Rule(
    name="consumer_lag",
    severity="critical",
    threshold=LAG_LIMIT,
    hold_s=120,
    summary="Lag alto en el grupo {group_name}",
    description="El grupo {group_name} del sitio {site_id} acumula {value} mensajes pendientes.",
)
PUMP_DUMP = Rule(
    name="pump_dump",
    severity="warning",
    reads=(metrics.PUMP_DUMP_ALERTS,),
    measure=_increase,
    range_s=300,
    threshold=0,
    hold_s=0,
    summary="Pump o Dump detectado en {par}",
    description="{par} suma {value} avisos nuevos de {tipo}.",
)
PRODUCER_SILENT = Rule(
    name="producer_silent",
    severity="critical",
    reads=(metrics.MESSAGES_SENT,),
    measure=_increase,
    range_s=120,
    compare=operator.eq,
    threshold=0,
    hold_s=120,
    summary="Productor en silencio para {par}",
    description="{instance} ha dejado de publicar {par} en {topic}.",
)
CONTAINER_CPU = Rule(
    name="container_cpu",
    severity="warning",
    reads=(metrics.CONTAINER_CPU,),
    measure=_cpu_percent,
    range_s=60,
    threshold=80,
    hold_s=300,
    summary="CPU alta en contenedor {name}",
    description="{name} usa el {value} % de una CPU.",
)
CONTAINER_MEMORY = Rule(
    name="container_memory",
    severity="warning",
    reads=(metrics.CONTAINER_MEMORY, metrics.CONTAINER_MEMORY_LIMIT),
    measure=_memory_usage_ratio,
    range_s=series.STEP_S,
    threshold=0.9,
    hold_s=180,
    summary="Memoria alta en contenedor {name}",
    description="{name} ocupa {value} veces la memoria que tiene permitida.",
)
METRIC_RULES = (PUMP_DUMP, PRODUCER_SILENT, CONTAINER_CPU, CONTAINER_MEMORY)


def breach_runs(breaches: DataFrame) -> DataFrame:
    """Group breaches at consecutive steps into runs, each with its ``peak`` and ``last_value``."""
    keys = [name for name in breaches.columns if name not in ("t", "value")]
    aggregations = {
        "peak": (F.max, F.col("value")),
        "last_value": (F.max, F.struct("t", "value")),
    }
    runs_df = Timeline.of(keys, "t", HOUR_US).runs(
        breaches, aggregations, max_gap=series.STEP_US
    )
    return runs_df.withColumn("last_value", F.col("last_value.value"))


def evaluate_rule(samples: DataFrame, rule: Rule) -> DataFrame:
    """Return every alert that ``rule`` fired over the full history in ``samples``."""
    runs_df = breach_runs(rule.breaches(samples)).withColumn(
        "fired", F.col("run_first") + rule.hold_us
    )
    fired_df = runs_df.filter(F.col("fired") <= F.col("run_last"))
    return _described(
        fired_df.withColumn("labels", F.from_json("label_set", LABELS)), rule
    )


def evaluate_lag_rule(lag_df: DataFrame, rule: Rule = CONSUMER_LAG) -> DataFrame:
    """Return every alert that the lag rule fired, evaluated at each broker poll regardless of the poll interval."""
    is_breach = rule.compare(F.col("lag"), rule.threshold).alias("breach")
    polls_df = lag_df.select(
        *GROUP_KEY, F.unix_micros("polled_at").alias("t"), "lag", is_breach
    )
    runs_df = Timeline.of(GROUP_KEY, "t", HOUR_US).runs(
        polls_df, {"peak": (F.max, F.col("lag"))}, same=["breach"]
    )
    hold_end = F.col("run_first") + rule.hold_s * SECOND_US
    sustained_df = runs_df.filter(F.col("breach") & (hold_end <= F.col("run_last")))
    breach_polls_df = polls_df.filter("breach").select(
        *GROUP_KEY, F.col("t").alias("fired")
    )
    fired_df = asof_join(
        sustained_df,
        breach_polls_df,
        GROUP_KEY,
        hold_end,
        F.col("fired"),
        HOUR_US,
        forward=True,
    )
    return _described(
        fired_df.withColumn("labels", to_map_column(group_labels())), rule
    )


def group_labels() -> dict[str, Column]:
    """Return the label columns for consumer group alerts."""
    return {name: F.col(name).cast("string") for name in GROUP_KEY}


def _described(fired_df: DataFrame, rule: Rule) -> DataFrame:
    return fired_df.select(
        F.lit(rule.name).alias("rule"),
        "labels",
        series_name().alias("series"),
        *named(rule.annotations("peak")),
        F.timestamp_micros("run_first").alias("active_since"),
        F.timestamp_micros("fired").alias("fired_at"),
        F.timestamp_micros("run_last").alias("last_at"),
        "peak",
    )
