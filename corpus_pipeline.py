"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns a DataFrame of documents.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    recipe,
)
from tickloom.llm.tables import read_corpus_table
from tickloom.session import materialize_result


def pass_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that fail the quality rules."""
    return quality_rules.apply_rules(documents, host="source")


def pass_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality classifier on the labelled subset and drop low-scoring documents. Keep all if none are labelled."""
    model = recipe.fit_quality_model(spark, documents, data_dir)
    return quality_classifier.filter_by_quality(
        documents, model, recipe.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping the lowest ID in each cluster. Documents with no words are kept."""
    return near_duplicates.drop_near_duplicates(
        documents, near_duplicates.SimilarityConfig(percent=80)
    )


def remove_benchmark(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages and update ``n_chars``. Drop only documents that are mostly benchmark text."""
    return decontamination.decontaminate(
        documents, read_corpus_table(spark, data_dir, "benchmark"), length="n_chars"
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return each document chunk with its token ``ids`` and sequence position. Null text yields only the end token."""
    chunks_df = recipe.build_training_chunks(spark, documents)
    packed_df = packing.pack(chunks_df, recipe.SEQUENCE_TOKENS).pieces.withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", pass_rules),
    ("quality_classifier", pass_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet and freeing its scratch tables."""
    df = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        df = materialize_result(partial(stage, spark, df, data_dir))
    return df
