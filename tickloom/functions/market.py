"""Market formulas: percent change, pump and dump detection, and relative strength."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column

# An absolute percent change above this threshold counts as a pump or dump.
PUMP_DUMP_PCT = 3.0

# RSI overbought and oversold thresholds, and an epsilon to avoid division by zero.
OVERBOUGHT = 70
OVERSOLD = 30
LOSS_EPSILON = 1e-10


def has_pair() -> Column:
    """Check that ``par`` is neither null nor empty. The result is never null."""
    return F.col("par").isNotNull() & (F.col("par") != "")


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Compute the percent change from ``before`` to ``after``, or null if ``before`` is zero."""
    return F.try_divide(as_column(after) - as_column(before), before) * 100


def is_pump_or_dump(
    change: Column | str = "cambio_pct", threshold: float = PUMP_DUMP_PCT
) -> Column:
    """Check whether the absolute change exceeds the threshold, using two comparisons for predicate pushdown."""
    change = as_column(change)
    return (change > threshold) | (change < -threshold)


def is_sharp_move(change: Column | str, threshold: float = PUMP_DUMP_PCT) -> Column:
    """Apply the ``is_pump_or_dump`` rule to a computed change, rounding to ignore floating-point error."""
    abs_change = F.abs(change)
    return (abs_change > threshold - 1e-6) & (F.round(abs_change, 6) > threshold)


def classify_move(change: Column | str = "cambio_pct") -> Column:
    """Return ``pump`` for a positive change, otherwise ``dump``."""
    return F.when(as_column(change) > 0, "pump").otherwise("dump")


def rise(before: Column | str, after: Column | str) -> Column:
    """Compute the gain from ``before`` to ``after``, or 0 if there is no gain or either value is null."""
    return F.greatest(as_column(after) - as_column(before), F.lit(0.0))


def relative_strength(mean_gain: Column | str, mean_loss: Column | str) -> Column:
    """Compute the ratio of mean gain to mean loss."""
    return as_column(mean_gain) / (as_column(mean_loss) + LOSS_EPSILON)


def relative_strength_index(mean_gain: Column | str, mean_loss: Column | str) -> Column:
    """Compute the relative strength index (RSI), from 0 to 100. Returns 0 for a flat market."""
    return 100 - 100 / (1 + relative_strength(mean_gain, mean_loss))
