"""Train and apply a price jump classifier on the candle history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS
from tickloom.functions.market import PUMP_DUMP_PCT
from tickloom.operators.blocks import BLOCK, with_time_frames
from tickloom.operators.candles import OTHER_VALUE_COLUMNS, get_final_minute_candles
from tickloom.operators.moves import MOVE_SPAN_MS
from tickloom.session import cut_lineage
from tickloom.sinks.folders import publish_snapshot

FEATURES = ("last_move", "recent_move", "candle_range", "volume_surge", "trade_surge")

# Lookback window for the mean volume and trade count that each candle is compared with.
BASELINE_WINDOW_MS = 15 * MINUTE_MS


def _scale_to_unit_interval(value: Column, midpoint: Column | float) -> Column:
    """Scale a magnitude to [0, 1], with 0.5 at ``midpoint``, so that a corrupt candle cannot dominate the fit."""
    scaled = F.try_divide(F.abs(value), F.abs(value) + F.abs(F.lit(midpoint)))
    return F.nanvl(scaled, F.lit(None))


def build_jump_examples(candles: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and ``label`` for each candle with neighbours one minute earlier and five minutes later.

    The label is true if the later close differs by more than 3 percent. The features use no future candles.
    """

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rangeBetween(-BASELINE_WINDOW_MS, -1)
        return {
            "previous": F.max("close").over(
                window.rangeBetween(-MINUTE_MS, -MINUTE_MS)
            ),
            "earlier": F.first("close").over(window.rangeBetween(-MOVE_SPAN_MS, 0)),
            "later": F.max("close").over(
                window.rangeBetween(MOVE_SPAN_MS, MOVE_SPAN_MS)
            ),
            "usual_volume": F.avg("volumen").over(baseline_window),
            "usual_trades": F.avg("num_trades").over(baseline_window),
        }

    minutes = get_final_minute_candles(candles, *OTHER_VALUE_COLUMNS)
    close = F.col("close")
    windowed = with_time_frames(
        minutes,
        ["par"],
        "open_time",
        window_columns,
        DAY_MS,
        BASELINE_WINDOW_MS,
        MOVE_SPAN_MS,
    )
    return (
        windowed.filter(F.col("previous").isNotNull() & F.col("later").isNotNull())
        .select(
            "par",
            "open_time",
            F.col(BLOCK).alias("day"),
            (F.round(F.abs(F.col("later") / close - 1), 8) > PUMP_DUMP_PCT / 100).alias(
                "label"
            ),
            _scale_to_unit_interval(close / F.col("previous") - 1, 0.01).alias(
                "last_move"
            ),
            _scale_to_unit_interval(close / F.col("earlier") - 1, 0.01).alias(
                "recent_move"
            ),
            _scale_to_unit_interval((F.col("high") - F.col("low")) / close, 0.01).alias(
                "candle_range"
            ),
            _scale_to_unit_interval(F.col("volumen"), F.col("usual_volume")).alias(
                "volume_surge"
            ),
            _scale_to_unit_interval(
                F.col("num_trades").cast("double"), F.col("usual_trades")
            ).alias("trade_surge"),
        )
        .fillna(0.5, ["volume_surge", "trade_surge"])
        .fillna(0.0, FEATURES)
    )


def train_jump_model(candles: DataFrame, output: str) -> DataFrame:
    """Train with the last day held out, then score every example with the saved and reloaded model.

    The model is saved to ``output/model``, which must not exist yet. Evaluation metrics for the last day are
    written to ``output/quality``.
    """
    examples = cut_lineage(build_jump_examples(candles)).withColumn(
        "target", F.col("label").cast("double")
    )
    last_day = examples.select(F.max("day")).first()[0]
    examples = examples.withColumn(
        "split", F.when(F.col("day") == last_day, "test").otherwise("train")
    )
    counts = {
        (split, label): n
        for split, label, n in examples.groupBy("split", "label").count().collect()
    }

    def has_both_labels(split: str) -> bool:
        return (split, True) in counts and (split, False) in counts

    if has_both_labels("train"):
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="target", regParam=1e-3, tol=1e-4),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {int(('train', True) in counts)}D AS score FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(examples.filter(F.col("split") == "train")).save(
        f"{output}/model"
    )

    scored = score_jumps(examples, f"{output}/model")
    publish_snapshot(
        _evaluate_auc(scored.filter(F.col("split") == "test"), has_both_labels("test")),
        f"{output}/quality",
    )
    return scored.select("par", "open_time", "split", "label", "score")


def score_jumps(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the jump probability predicted by the saved model, to rows with the ``FEATURES`` columns."""
    scored = PipelineModel.load(model_path).transform(examples)
    return (
        scored.withColumn("score", vector_to_array("probability")[1])
        if "probability" in scored.columns
        else scored
    )


def _evaluate_auc(test_df: DataFrame, has_both_labels: bool) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that ranks by ``last_move`` alone."""

    def compute_auc(column: str) -> Column:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=column, labelCol="target"
        )
        return F.lit(evaluator.evaluate(test_df) if has_both_labels else None).cast(
            "double"
        )

    counts = test_df.agg(
        F.count("*").alias("test_rows"), F.count_if("label").alias("test_jumps")
    )
    return counts.withColumns(
        {"auc": compute_auc("score"), "last_move_auc": compute_auc("last_move")}
    )
