"""Document quality scoring with a factorisation machine over word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.factorisation import FactorisationMachine, SparseRows
from tickloom.llm.tasks import map_texts, to_utf8
from tickloom.llm.text_features import NUM_FEATURES, extract_text_features
from tickloom.operators.lookups import unique_column_name
from tickloom.session import cut_lineage, scratch_scope

_FEATURE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its metadata columns. Model size is set by ``NUM_FEATURES`` and the rank."""

    machine: FactorisationMachine
    metadata: Sequence[str | Column]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str | Column] = (),
    sample_rows: int = 12_000,
    sample_bytes: int = 128 << 20,
    rank: int = 8,
    epochs: int = 2,
) -> QualityModel:
    """Train a model to predict ``labels.label`` (1 for good, 0 for bad) from ``text`` and categorical ``metadata``.

    Trains on the full text of the first ``sample_rows`` labelled documents, ordered by a hash of ``doc_id``, or on
    fewer if their features exceed ``sample_bytes``. Only the sampled features are collected to the driver. Null
    labels and ids are ignored, conflicting labels are averaged, and documents are deduplicated by id. With no
    training data, the model scores every document 0.5.
    """
    targets_df = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    sample_order = F.xxhash64("doc_id"), "doc_id"
    sampled_labels_df = (
        targets_df.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(sample_rows)
    )
    inputs_df = documents.select(
        "doc_id", to_utf8("text").alias("text"), *_hash_metadata(metadata)
    )
    sampled_df = inputs_df.join(F.broadcast(sampled_labels_df), "doc_id")
    packed_features = map_texts(
        documents.sparkSession, _pack_features, "binary", "text", *inputs_df.columns[2:]
    )

    with scratch_scope():
        features_df = sampled_df.select(
            "doc_id", "label", packed_features.alias("entries")
        )
        deduplicated_df = cut_lineage(
            features_df.groupBy("doc_id", "label").agg(
                F.min("entries").alias("entries")
            )
        )
        sizes_df = (
            deduplicated_df.select("doc_id", F.length("entries").alias("size"))
            .orderBy(*sample_order)
            .limit(sample_rows)
        )
        cumulative_df = sizes_df.select(
            "doc_id", F.sum("size").over(Window.orderBy(*sample_order)).alias("total")
        )
        within_budget_df = F.broadcast(
            cumulative_df.filter(F.col("total") <= sample_bytes)
        )
        table = (
            deduplicated_df.join(within_budget_df, "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )

    entries = np.frombuffer(
        b"".join(table["entries"].to_pylist()), _FEATURE_ENTRY_DTYPE
    )
    offsets = ragged.sizes_to_offsets(
        pc.binary_length(table["entries"]).to_numpy() // _FEATURE_ENTRY_DTYPE.itemsize
    )
    rows = SparseRows(entries["feature"], entries["value"], offsets)
    return QualityModel(
        FactorisationMachine.fit(
            rows, table["label"].to_numpy(), NUM_FEATURES, rank, epochs
        ),
        metadata,
    )


def score(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1, in a single scan and in time linear in the full text length.

    Null text is treated as empty, null metadata is its own category, and identical inputs get identical scores.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model.machine)

    def predict_batch(texts: list[bytes], *metadata: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.probabilities(
                extract_text_features(texts, [hashes.to_numpy() for hashes in metadata])
            )
        )

    return documents.withColumn(
        output_col,
        map_texts(
            spark, predict_batch, "double", "text", *_hash_metadata(model.metadata)
        ),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all columns unchanged."""
    score_col = unique_column_name(documents, "quality_score")
    return (
        score(documents, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _hash_metadata(metadata: Sequence[str | Column]) -> list[Column]:
    return [
        F.xxhash64(F.lit(index), value).alias(f"attribute_{index}")
        for index, value in enumerate(metadata)
    ]


def _pack_features(texts: list[bytes], *metadata: pa.Array) -> pa.Array:
    rows = extract_text_features(texts, [hashes.to_numpy() for hashes in metadata])
    entries = np.empty(len(rows.features), _FEATURE_ENTRY_DTYPE)
    entries["feature"], entries["value"] = rows.features, rows.values
    return ragged.to_binary_array(entries, rows.bounds)
