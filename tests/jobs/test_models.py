import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    MIDNIGHT_MS,
    assert_results_equal,
    candle,
    expected,
    make_df,
    make_tick,
    collect_tuples,
)
from tickloom.jobs import jump_model, regimes
from tickloom.schemas import KLINE_HISTORY, TICKER_HISTORY
from tickloom.sinks.tables import read_table_or_parquet
from tickloom.sources.tables import read_table


def area_under_roc(pdf: pd.DataFrame, score_col: str) -> float:
    """Compute ROC AUC: the probability that a random jump candle scores higher than a random non-jump candle."""
    n_positive = pdf.label.sum()
    n_negative = (~pdf.label).sum()
    return (
        pdf[score_col].rank()[pdf.label].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


def make_volatile_candles(seed: int, minutes: range) -> list[dict]:
    """Generate candles with periodic bursts of high volatility and some missing, duplicate or invalid rows."""
    rng, rows = random.Random(seed), []
    for pair in "ABC":
        close = 100.0
        for minute in minutes:
            open_price = close
            close = close * (1 + rng.gauss(0, 0.03 if minute % 100 < 20 else 0.001))
            prices = {
                "open": open_price,
                "high": max(open_price, close),
                "low": min(open_price, close),
            }
            dirty_fields = {
                "volumen": rng.choice([None, 0.0, 1.0, 1e300, float("nan")]),
                "num_trades": rng.choice([None, 4]),
            }
            rows += [
                candle(minute, close, pair, **prices, **dirty_fields)
            ] * rng.choices([1, 0, 2], [30, 1, 1])[0]
    return rows


def test_jump_model_holdout_auc_meets_last_move_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scored_df = jump_model.train_jump_model(
        read_table(spark, data_dir, "kline_history"), str(tmp_path)
    )
    examples = expected(data_dir, "jump_labels")
    assert_results_equal(scored_df.drop("score"), examples.drop_columns("last_move"))

    pdf = scored_df.toArrow().to_pandas().merge(examples.to_pandas())
    holdout = pdf[pdf.split == "test"]
    assert pdf.score.between(0, 1).all() and holdout.label.sum() >= 50
    assert (
        area_under_roc(holdout, "score") >= area_under_roc(holdout, "last_move") - 0.02
    )
    metrics = read_table_or_parquet(spark, str(tmp_path / "quality")).first()
    assert (metrics.test_rows, metrics.auc) == (
        len(holdout),
        pytest.approx(area_under_roc(holdout, "score"), 0.01),
    )


def test_scores_have_no_leakage_from_holdout_or_future_candles(spark, tmp_path):
    past_candles = make_volatile_candles(1, range(-600, 100))
    scores = []
    for future_seed in (2, 3):
        history_df = make_df(
            spark,
            KLINE_HISTORY,
            past_candles + make_volatile_candles(future_seed, range(100, 400)),
        )
        pdf = (
            jump_model.train_jump_model(history_df, str(tmp_path / str(future_seed)))
            .toArrow()
            .to_pandas()
        )
        assert area_under_roc(pdf[pdf.split == "test"], "score") > 0.8
        scores.append(pdf[pdf.open_time < MIDNIGHT_MS + 100 * 60_000])
    joined = pd.merge(*scores, on=["par", "open_time"])
    assert len(joined) > 1500 and np.allclose(joined.score_x, joined.score_y, atol=1e-6)


@pytest.mark.parametrize("minutes", [range(0), range(200)])
def test_score_is_constant_without_training_data(spark, tmp_path, minutes):
    scored_df = jump_model.train_jump_model(
        make_df(spark, KLINE_HISTORY, make_volatile_candles(1, minutes)), str(tmp_path)
    )
    assert collect_tuples(scored_df.select("split", "score").distinct()) == (
        [("test", 0.0)] if minutes else []
    )


@pytest.mark.parametrize("data", ["sample", "rough"])
def test_each_hour_is_assigned_to_nearest_regime_centroid(
    spark, data_root, rough_dir, tmp_path, data
):
    data_dir = rough_dir if data == "rough" else str(data_root / "sf0.01")
    hourly_df = regimes.learn_regimes(
        read_table(spark, data_dir, "ticker_history"), str(tmp_path)
    )
    assert_results_equal(
        hourly_df.drop("regime"), expected(data_dir, "hourly_features")
    )

    pdf = hourly_df.toArrow().to_pandas()
    features = pdf[list(regimes.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == pdf.regime).all()
    saved_centroids_df = (
        read_table_or_parquet(spark, str(tmp_path / "centres"))
        .orderBy("regime")
        .drop("regime")
    )
    assert np.allclose(collect_tuples(saved_centroids_df), centroids, atol=1e-5)


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_clustering_handles_few_distinct_points_with_many_duplicates(
    spark, tmp_path, distinct_points
):
    changes = [0.1 * n for n in range(distinct_points)]
    rows = [
        make_tick(hour * 3600, 0.1, cambio_pct=change)
        for hour, change in enumerate(changes + changes[:1] * 300)
    ]
    hourly_df = regimes.learn_regimes(
        make_df(spark, TICKER_HISTORY, rows), str(tmp_path)
    )
    assignments = collect_tuples(hourly_df.select("mean_change", "regime").distinct())
    assert len(assignments) == distinct_points
    assert {regime for _, regime in assignments} == set(range(min(distinct_points, 4)))
