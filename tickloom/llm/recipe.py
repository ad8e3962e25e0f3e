"""Operator settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import packing, quality_classifier
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.tokens import DocumentTokenizer, get_tokenizer_path

SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
FOLDS = 5


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the held-out fold (one of ``FOLDS``), which is excluded from all training."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit a classifier for ``labels.quality`` on the ``documents`` that are not held out.

    The size bucket is the only metadata feature, since language or source would bias scores by a text's origin.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    size_bucket = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    return quality_classifier.fit(
        documents,
        labels.select("doc_id", F.col("quality").alias("label")),
        [size_bucket],
    )


def build_training_chunks(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Tokenise documents with the end-of-word BPE vocabulary and split them into chunks that fit in a sequence."""
    tokenizer = DocumentTokenizer.load(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return packing.tokenise_and_split(documents, tokenizer, SEQUENCE_TOKENS)
