"""Identify market regimes by clustering each pair's hourly volatility and price change."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, floor_to, instant
from tickloom.functions.columns import is_finite
from tickloom.functions.moments import population_stddev, summarise_prices
from tickloom.operators.ticks import is_priced_tick
from tickloom.schemas import DOUBLE, INT, record
from tickloom.session import cut_lineage, create_literal_df
from tickloom.sinks.folders import publish_snapshot

log = logging.getLogger(__name__)

REGIMES = 4
FEATURES = ("volatility_pct", "mean_change")

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

Centroid = tuple[float, ...]


def hourly_features(ticks: DataFrame) -> DataFrame:
    """Compute volatility (price stddev as a percentage of the mean) and mean 24-hour change per pair and hour."""
    hourly_stats = (
        ticks.filter(is_priced_tick() & is_finite("precio") & is_finite("cambio_pct"))
        .groupBy("par", instant(floor_to("timestamp", HOUR_MS)).alias("hour_start"))
        .agg(*summarise_prices(), _exact_mean("cambio_pct").alias("mean_change"))
    )
    volatility = 100 * population_stddev() / F.col("mean")
    return hourly_stats.select(
        "par", "hour_start", volatility.alias("volatility_pct"), "mean_change"
    )


def _exact_mean(name: str) -> Column:
    """Return the mean, exact when all values are equal so that floating-point error cannot create a regime."""
    return F.when(F.min(name) == F.max(name), F.min(name)).otherwise(F.avg(name))


def learn_regimes(
    ticks: DataFrame, output: str, n_regimes: int = REGIMES, seed: int = 7
) -> DataFrame:
    """Assign a ``regime`` to every pair and hour using k-means on the standardised features.

    The scaling parameters are saved to ``output/scaling`` and the centroids, in ascending order of volatility, to
    ``output/centres``.
    """
    features = cut_lineage(hourly_features(ticks))
    stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean"),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            .otherwise(0.0)
            .alias("deviation"),
        )
        for name in FEATURES
    ]
    scaling = publish_snapshot(
        features.agg(F.array(*stats).alias("all")).select(F.inline("all")),
        f"{output}/scaling",
    )
    scaled = features.withColumns(
        {
            f"scaled_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling.collect()
        }
    )

    centroids = [
        tuple(point)
        for point in scaled.select(*_SCALED_FEATURES).distinct().take(n_regimes + 1)
    ]
    if len(centroids) > n_regimes:
        points = VectorAssembler(
            inputCols=list(_SCALED_FEATURES), outputCol="features"
        ).transform(scaled)
        model = KMeans(
            k=n_regimes, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        ).fit(points)
        centroids = _reseed_empty_clusters(
            scaled, [tuple(c.tolist()) for c in model.clusterCenters()], n_regimes
        )
    centroids.sort()

    schema = record(regime=INT, **dict.fromkeys(_SCALED_FEATURES, DOUBLE))
    rows = [(regime, *centroid) for regime, centroid in enumerate(centroids)]
    publish_snapshot(
        create_literal_df(ticks.sparkSession, schema, rows), f"{output}/centres"
    )
    regime = _nearest(centroids)["regime"] if centroids else F.lit(0)
    return scaled.select(*features.columns, regime.alias("regime"))


def _nearest(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its index, ``regime``."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(_SCALED_FEATURES, centroid)
            ).alias("distance"),
            F.lit(regime).alias("regime"),
        )
        for regime, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    scaled: DataFrame, centroids: list[Centroid], n_regimes: int
) -> list[Centroid]:
    """Continue k-means until no cluster is empty; MLlib can return fewer clusters when most points coincide.

    An empty cluster is reseeded at the point farthest from its assigned centroid. Usually a single pass
    confirms convergence.
    """
    point = F.struct(*_SCALED_FEATURES)
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            scaled.withColumn("nearest", _nearest(centroids))
            .groupBy("nearest.regime")
            .agg(
                F.struct(*map(F.avg, _SCALED_FEATURES)).alias("mean"),
                F.when(
                    F.min(point) != F.max(point),
                    F.max(F.struct("nearest.distance", point)),
                ).alias("farthest"),
            )
            .collect()
        )
        if len(clusters) == n_regimes and all(
            math.dist(c.mean, centroids[c.regime]) <= _TOLERANCE for c in clusters
        ):
            break
        centroids = [tuple(cluster.mean) for cluster in clusters]
        if len(clusters) < n_regimes:
            _, outlier = max(
                cluster.farthest for cluster in clusters if cluster.farthest
            )
            centroids.append(tuple(outlier))
    else:
        log.warning(
            "the regimes had not settled after %d further steps", _MAX_ITERATIONS
        )
    return centroids
