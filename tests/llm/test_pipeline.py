import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import random_text, table, with_extra_columns, random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = random_text(7000, 25)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: clean documents (ids 0-59) and cases for each stage (ids from 100, 200, 300, 400)."""
    rows = [(n, random_text(n, 40 + 9 * n), "en", f"s{n % 6}") for n in range(59)] + [
        (59, random_text(59, 20_000), None, None)
    ]
    rows += [
        (100, None, None, "s1"),
        (101, "", "en", "s2"),
        (102, "again " * 90, "en", "s3"),
    ]
    rows += [
        (110, random_text(110), "en", "farm"),
        *((111 + n, "too short", "en", "farm") for n in range(40)),
    ]
    rows += [
        (200 + n, " | ".join(random_words(200 + n, 80)), "en", f"s{n % 6}")
        for n in range(20)
    ]
    rows += [
        rows[3],
        (300, rows[5][1], "en", "s0"),
        (301, rows[40][1] + " more", "en", "s1"),
        (None, *rows[6][1:]),
    ]
    rows += [
        (400, f"{random_text(400)} {PASSAGE} {random_text(401)}", "en", "s2"),
        (401, PASSAGE, "en", "s3"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_extra_columns(
            table(spark, rows, DOCUMENT_SCHEMA).withColumn(
                "n_chars", F.length("text").cast("long")
            ),
            *("kept", "score", "n_hit", "component_id", "length"),
        ),
        "labels": table(
            spark,
            [(n, int(n < 200)) for n in (*range(40), *range(200, 214))],
            "doc_id long, quality int",
        ),
        "benchmark": table(spark, [(1, PASSAGE)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [row.doc_id for row in documents.collect()]
    removed_ids_by_stage = [
        range(100, 200),
        range(200, 300),
        [3, 300, 301, None],
        [401],
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result = stage(spark, documents, data_dir)
        assert result.dtypes == documents.dtypes
        result.write.parquet(str(tmp_path / name))
        documents = spark.read.parquet(str(tmp_path / name))
        for doc_id in set(removed_ids) & set(remaining_ids):
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in documents.collect()), key=str) == sorted(
            remaining_ids, key=str
        ), name

    cleaned = documents.filter("doc_id = 400").first()
    assert (cleaned.text, cleaned.n_chars) == (
        f"{random_text(400)} \n {random_text(401)}",
        len(cleaned.text),
    )
    assert (cleaned.kept, cleaned.score, cleaned.n_hit) == ("kept", "score", "n_hit")


def test_full_pipeline_packs_clean_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == [
        *range(60),
        400,
    ]
    assert all(
        piece.offset + piece.length <= 4096 and len(piece.ids) == 4 * piece.length
        for piece in pieces
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(
        spark,
        spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 0"),
        data_dir,
    ).isEmpty()
