"""Helpers for building column expressions and avoiding repeated evaluation."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def explode_structs(*structs: Column) -> Column:
    """Build a generator expression that emits one row per struct, with its fields as columns."""
    return F.inline(F.array(*structs))


def to_map_column(entries: Mapping[str, object]) -> Column:
    """Build a map column from a mapping whose values are columns or literals."""
    return F.create_map(*[F.lit(part) for entry in entries.items() for part in entry])


def map_lookup(entries: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in ``entries``, returning null if it is missing."""
    return F.try_element_at(to_map_column(entries), key)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Propagates nulls and supports predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def upper_case(text: Column | str) -> Column:
    """Uppercase with an ASCII fast path, as an executor's first ``upper`` call spends seconds on Unicode setup."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(
        is_ascii, F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    ).otherwise(F.upper(text))


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expression only once per row.

    Use this for expensive expressions such as JSON parsing. The optimizer inlines a projected expression
    into every filter that references it; wrapping it in a generator prevents this.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, explode_structs(F.struct(*named(columns))))


def repartition_for_reuse(
    rows: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Add an optimizer barrier so that multiple branches of a plan can reuse a shuffle of ``rows``.

    Spark only reuses a shuffle between identical subplans, and per-branch column pruning and predicate pushdown
    make them differ. A generator blocks both without changing the data. The ``partitioned_by`` columns
    bypass the generator so that downstream operators can still use the existing partitioning.
    """
    barrier_columns = {
        name: F.col(name) for name in rows.columns if name not in partitioned_by
    }
    return with_columns_once(rows, **barrier_columns).select(*rows.columns)
