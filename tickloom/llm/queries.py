"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm import (
    decontamination,
    extraction,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    recipe,
    sharding,
    token_store,
    url_filter,
)
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.tokens import DocumentTokenizer, get_tokenizer_path
from tickloom.session import create_literal_df, new_scratch_path

URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few 4,096-token sequences as possible and return each chunk's position."""
    chunks_df = recipe.build_training_chunks(
        spark, read_corpus_table(spark, data_dir, "documents")
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    ).pieces


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, using a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = quality_classifier.score(
        documents, recipe.fit_quality_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    held_out = recipe.is_held_out("doc_id")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85 percent similarity threshold and flag the one to keep per group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        documents, near_duplicates.SimilarityConfig(percent=85)
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to entropy-coded token files and read them back, replacing token ids with a checksum."""
    tokenizer = DocumentTokenizer.load(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, store_path
    )
    return (
        token_store.read_tokens(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the host's boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extraction.extract_text(pages).select("page_id", "url", "text", "n_chars")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and source-level rules."""
    output_cols = "doc_id", *quality_rules.MEASURES, "base_failed"
    metrics_df = quality_rules.measure(
        read_corpus_table(spark, data_dir, "documents")
    ).select(*output_cols, "source")
    return quality_rules.add_host_verdicts(metrics_df, "source").select(
        *output_cols, "kept", "host_failure_rate"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow or block verdict with the matching rule."""
    rules_df = create_literal_df(
        spark, StructType.fromDDL("host string, path string, verdict string"), URL_RULES
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of balanced byte size, clustered by language and length."""
    sized_df = sharding.add_size_and_checksum(
        read_corpus_table(spark, data_dir, "documents")
    )
    dimensions = sharding.categorical_dimension("lang"), F.log("size")
    sharded_df = sharding.assign_shards(
        sized_df.select("doc_id", "size", "text_crc32", "lang"), dimensions, shards=16
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
