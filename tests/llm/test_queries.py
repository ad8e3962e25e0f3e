"""Tests for the predefined queries against the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.support import assert_results_equal, get_physical_plan
from tickloom.llm import queries, statements
from tickloom.llm.bins import bin_count_lower_bound
from tickloom.llm.quality_rules import measure
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


def get_token_ids(database, tokenizer_file: str, end_id: int) -> dict[int, np.ndarray]:
    doc_ids, texts = zip(
        *database.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        ).fetchall()
    )
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_file)).encode_batch(
        texts, add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlaps, statements.BENCHMARK_OVERLAPS),
        (queries.rule_verdicts, statements.DOCUMENT_MEASURES),
        (queries.url_verdicts, statements.URL_VERDICTS),
    ],
    ids=["near duplicates", "overlaps", "rules", "urls"],
)
def test_query_matches_reference_sql(spark, data_dir, database, query, statement):
    expected = database.sql(statement).to_arrow_table()
    assert_results_equal(
        query(spark, data_dir).select(*expected.column_names), expected
    )


def test_packing_matches_reference_token_ids_and_is_near_optimal(
    spark, data_dir, database
):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sorted((p.doc_id, p.start, p.ids_crc32) for p in pieces) == [
        (doc_id, start, zlib.crc32(ids[start : start + 4096]))
        for doc_id, ids in get_token_ids(database, "word_bpe_49k.json", 1).items()
        for start in range(0, len(ids), 4096)
    ]
    assert (
        len({p.sequence_id for p in pieces})
        <= bin_count_lower_bound(np.array([p.length for p in pieces]), 4096) + 1
    )


def test_token_files_match_reference_token_ids(spark, data_dir, database):
    expected, start = [], 0
    for doc_id, ids in get_token_ids(database, "byte_bpe_50k.json", 2).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_contents(spark, data_dir).collect()))
        == expected
    )


def test_quality_scores_predict_held_out_labels(spark, data_dir, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_page_texts_match_article_content(spark, data_dir, database):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in database.sql("SELECT page_id, html FROM pages").fetchall()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, data_dir).collect()
    } == expected


def test_shard_sizes_are_balanced_within_one_document(spark, data_dir):
    sharded_df = queries.document_shards(spark, data_dir)
    sizes = Counter()
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(sharded_df))
    rows = sharded_df.collect()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(16))
    assert max(abs(size - sizes.total() / 16) for size in sizes.values()) <= max(
        row.size for row in rows
    )


def test_rules_plan_has_no_udfs_or_shuffles_and_splits_text_once(spark, data_dir):
    plan = get_physical_plan(
        measure(read_corpus_table(spark, data_dir, "documents")).where(
            "NOT base_failed"
        )
    )
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("array_remove(") == 1
    )
