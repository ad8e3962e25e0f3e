"""Column expressions for filtering, identifying and formatting metric series by label.

A label with an empty value is treated as missing, and label order is ignored.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column, to_map_column


def label(name: str) -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return F.coalesce(F.try_element_at("labels", F.lit(name)), F.lit(""))


def label_matches(name: str, pattern: str) -> Column:
    """Check whether a label's value fully matches a regular expression."""
    return label(name).rlike(rf"(?s)\A(?:{pattern})\z")


def selector(*metrics: str, **labels: str) -> Column:
    """Build a predicate for samples that match any of ``metrics`` and all of ``labels``."""
    condition = F.col("metric").isin(*metrics)
    for name, value in labels.items():
        condition &= label(name) == value
    return condition


def _sorted_labels() -> Column:
    return F.sort_array(F.map_entries("labels"))


def non_empty_labels() -> Column:
    """Return the non-empty labels as an array of ``key``/``value`` structs, sorted by key."""
    return F.filter(_sorted_labels(), lambda e: e["value"] != "")


def series_name() -> Column:
    """Build a readable series identifier from comma-separated ``name=value`` pairs, sorted by name."""
    pairs = F.transform(
        _sorted_labels(),
        lambda e: F.when(e["value"] != "", F.concat(e["key"], F.lit("="), e["value"])),
    )
    return F.array_join(pairs, ",")


def label_set() -> Column:
    """Encode the labels as canonical JSON that can be used as a grouping or join key and parsed back."""
    return F.to_json(F.map_from_entries(non_empty_labels()))


def with_default_labels(defaults: Mapping[str, str]) -> Column:
    """Add ``defaults`` to the labels map. Their keys are expected to be absent from the existing labels."""
    return F.map_concat("labels", to_map_column(defaults).cast("map<string,string>"))


def render(template: str, **columns: Column) -> Column:
    """Fill a template's ``{name}`` placeholders from ``columns``, falling back to label values."""
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if name:
            parts.append(columns[name] if name in columns else label(name))
    return F.concat(*parts)


def sample(
    metric: Column | str, ts: Column | str, value: Column | str, **labels: Column
) -> Column:
    """Build a struct that matches the metric sample schema."""
    return F.struct(
        F.lit(metric).alias("metric"),
        to_map_column(labels).cast("map<string,string>").alias("labels"),
        as_column(ts).alias("ts"),
        as_column(value).cast("double").alias("value"),
    )
