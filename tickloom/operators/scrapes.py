"""Formatting and parsing of the Prometheus text exposition format, and scrape outage detection."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.clock import HOUR_US, SECOND_US, instant
from tickloom.functions.columns import map_lookup, to_map_column, with_columns_once
from tickloom.functions.labels import label, non_empty_labels
from tickloom.functions.parsing import decimal_number
from tickloom.operators.timeline import Timeline

# A line of the Prometheus text format: name{label="value",...} number [epoch milliseconds]
_LABEL = r'([^\s=,"{}]+)="((?:[^"\\]++|\\.)*+)"'
_LABELS = r"\{((?:\s*" + _LABEL + r"\s*,?)*+)\s*\}"
_NAME = r"([^\s{}]+)"
_NUMBER_AND_TIME = r"(\S+)(?:\s+(-?\d+))?"
_LINE = rf"(?s)\A\s*{_NAME}\s*(?:{_LABELS}|\s)\s*{_NUMBER_AND_TIME}\s*\z"
_LINE_GROUPS = {"metric": 1, "label_text": 2, "value_text": 5, "time_text": 6}

_SPECIAL_VALUES = {"+Inf": float("inf"), "-Inf": float("-inf"), "NaN": float("nan")}


def _replaced(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def format_sample_line() -> Column:
    """Format a metric sample as a Prometheus text line, rounding its timestamp down to milliseconds."""

    def format_label(entry: Column) -> Column:
        escaped = _replaced(entry["value"], ("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))
        return F.format_string('%s="%s"', entry["key"], escaped)

    labels = F.array_join(F.transform(non_empty_labels(), format_label), ",")
    value = _replaced(
        F.col("value").cast("string"), ("-Infinity", "-Inf"), ("Infinity", "+Inf")
    )
    return F.format_string(
        "%s{%s} %s %d",
        "metric",
        labels,
        F.coalesce(value, F.lit("NaN")),
        F.unix_millis("ts"),
    )


def parse_sample_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into metric samples, using ``scraped_at`` when a line has no timestamp.

    Comments and blank lines are skipped. A malformed line becomes a sample with a null value, an empty
    metric name and the raw text in the ``line`` label, which metric ingestion then quarantines.
    """

    def unescape(text: Column) -> Column:
        segments = F.transform(
            F.split(text, r"\\\\"),
            lambda segment: _replaced(segment, ('\\"', '"'), ("\\n", "\n")),
        )
        return F.array_join(segments, "\\")

    fields = {
        name: F.regexp_extract("line", _LINE, group)
        for name, group in _LINE_GROUPS.items()
    }
    parsed_df = with_columns_once(
        with_columns_once(lines.filter(~F.col("line").rlike(r"\A\s*(#|\z)")), **fields),
        names=F.regexp_extract_all("label_text", F.lit(f"(?s){_LABEL}"), 1),
        texts=F.regexp_extract_all("label_text", F.lit(f"(?s){_LABEL}"), 2),
        value=F.coalesce(
            decimal_number(F.col("value_text")),
            map_lookup(_SPECIAL_VALUES, F.col("value_text")),
        ),
    )
    is_valid = F.col("value").isNotNull() & (
        F.array_distinct("names") == F.col("names")
    )
    labels = F.map_from_arrays("names", F.transform("texts", unescape))
    return parsed_df.select(
        F.when(is_valid, F.col("metric")).otherwise("").alias("metric"),
        F.when(is_valid, labels)
        .otherwise(to_map_column({"line": F.col("line")}))
        .alias("labels"),
        F.coalesce(instant(F.col("time_text").try_cast("bigint")), "scraped_at").alias(
            "ts"
        ),
        F.when(is_valid, F.col("value")).alias("value"),
    )


def find_scrape_outages(samples: DataFrame, min_missed: int = 2) -> DataFrame:
    """Find gaps where a target (``job``, ``instance``) missed at least ``min_missed`` consecutive scrapes.

    Alert rules do not fire without samples, so these are also gaps in alert coverage. The number of
    missed scrapes is derived from the job's scrape interval and rounded to the nearest integer.
    """
    target_keys = ("job", "instance")
    scrapes = samples.select(
        *[label(name).alias(name) for name in target_keys],
        F.unix_micros("ts").alias("at"),
    ).distinct()

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"before": F.lag("at").over(window)}

    interval_s = F.coalesce(
        map_lookup(metrics.SCRAPE_INTERVALS_S, F.col("job")),
        F.lit(metrics.DEFAULT_SCRAPE_INTERVAL_S),
    )
    missed_scrapes = F.floor(
        (F.col("at") - F.col("before")) / (interval_s * SECOND_US) - 0.5
    )
    return (
        Timeline.of(target_keys, "at", HOUR_US)
        .sliding(scrapes, build_lag_columns, behind=1)
        .filter(missed_scrapes >= min_missed)
        .select(
            *target_keys,
            F.timestamp_micros("before").alias("last_scrape_at"),
            F.timestamp_micros("at").alias("resumed_at"),
            missed_scrapes.alias("missed_scrapes"),
        )
    )
