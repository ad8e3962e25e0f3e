"""Price statistics that can be merged without rescanning the ticks.

A summary consists of the columns ``priced`` (price count), ``mean``, ``squares`` (sum of squared
deviations from the mean), ``lowest`` and ``highest``. Raw sums of squares are avoided: prices
vary so little relative to their magnitude that subtracting those sums causes catastrophic cancellation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import DOUBLE, LONG, record

PRICE_SUMMARY = record(
    priced=LONG, mean=DOUBLE, squares=DOUBLE, lowest=DOUBLE, highest=DOUBLE
)


def summarise_prices(price_column: str = "precio") -> list[Column]:
    """Build the aggregate expressions for a price summary."""
    return [
        F.count(price_column).alias("priced"),
        F.avg(price_column).alias("mean"),
        (F.var_pop(price_column) * F.count(price_column)).alias("squares"),
        F.min(price_column).alias("lowest"),
        F.max(price_column).alias("highest"),
    ]


def merge_price_summaries() -> list[Column]:
    """Build the aggregate expressions that merge partial price summaries into one."""
    return [
        F.sum("priced").alias("priced"),
        weighted_mean("priced", "mean").alias("mean"),
        (F.sum("squares") + weighted_comoment("priced", "mean", "mean")).alias(
            "squares"
        ),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]


def weighted_mean(weight: str, value: str) -> Column:
    """Compute the mean of ``value`` weighted by ``weight``, or null if the total weight is zero or null."""
    return F.try_divide(F.sum(F.col(weight) * F.col(value)), F.sum(weight))


def weighted_comoment(weight: str, x: str, y: str) -> Column:
    """Compute the sum of ``w * (x - X) * (y - Y)``, where X and Y are the weighted means.

    This equals ``C(w * x, y) - X * C(w, y)``, where C is the unweighted co-moment. Spark computes C in one
    numerically stable pass, so the means do not need to be precomputed.
    """
    return F.regr_sxy(F.col(weight) * F.col(x), y) - weighted_mean(
        weight, x
    ) * F.regr_sxy(weight, y)


def _stddev(degrees_of_freedom: Column) -> Column:
    has_variance = F.col("lowest") != F.col("highest")
    squared_deviations = F.when(
        has_variance, F.greatest("squares", F.lit(0.0))
    ).otherwise(0.0)
    return F.when(
        degrees_of_freedom > 0, F.sqrt(squared_deviations / degrees_of_freedom)
    )


def population_stddev() -> Column:
    """Compute a summary's population standard deviation: exactly 0 for constant prices, null for no prices."""
    return _stddev(F.col("priced"))


def sample_stddev() -> Column:
    """Compute a summary's sample standard deviation, or null for fewer than two prices."""
    return _stddev(F.col("priced") - 1)
