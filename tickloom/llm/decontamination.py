"""Detect and remove passages in training documents that overlap with benchmark items.

Both sides use the same normalisation: A to Z are lower-cased, and text is split into words on non-alphanumeric
ASCII characters. Each document's words stream through a suffix automaton of the items, so the corpus is scanned
without a shuffle. A benchmark too large for one automaton is sharded, with one corpus scan per shard.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.suffix_automaton import WindowMatcher
from tickloom.llm.tasks import map_texts, to_utf8
from tickloom.llm.words import PUNCTUATION_TABLE, SPACE, Words
from tickloom.operators.lookups import lookup_join, unique_column_name
from tickloom.session import cut_lineage

AUTOMATON_BYTES = 2 << 20
OVERLAP_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "item_ids",
    "spans",
    "clean_text",
)

_MATCH_FIELDS = "longest_match: long, item_ids: array<string>, spans: array<struct<start: long, end: long>>"
_OVERLAP_SCHEMA = (
    f"struct<n_words: long, n_hit: long, {_MATCH_FIELDS}, clean_text: binary>"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the ``text`` of the benchmark items.

    A match must be at least ``window`` words long or cover a whole item. The added columns are ``n_words``,
    ``n_hit`` (matched word count), ``longest_match``, ``item_ids`` (distinct, as sorted strings), ``spans`` (word
    index ranges) and ``clean_text``, in which each span is replaced by a newline.

    Null or empty texts have no words and are unchanged, as are all texts if the benchmark is empty. Duplicate
    documents are preserved. An item without words matches nothing; one without ``item_id`` is matched but not
    listed. Items are collected and broadcast in shards of about ``automaton_bytes``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8("text").alias("text")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)))
    ).first()[0]
    n_shards = max(1, math.ceil((n_bytes or 0) / automaton_bytes))
    *prior_shards, last_shard = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == n)
        for n in range(n_shards)
    )

    overlap_col = unique_column_name(documents, "overlap")
    with_prior_matches = _with_matches(documents, prior_shards, window, overlap_col)
    prior_matches = F.from_json(overlap_col, f"array<struct<{_MATCH_FIELDS}>>")
    scanned = with_prior_matches.withColumn(
        overlap_col, _overlap_column(last_shard, window, prior_matches)
    )
    new_columns = {name: F.col(overlap_col)[name] for name in OVERLAP_COLUMNS}
    new_columns["clean_text"] = F.coalesce(
        new_columns["clean_text"].cast("string"), "text"
    )
    return scanned.withColumns(new_columns).drop(overlap_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    length: str | None = None,
) -> DataFrame:
    """Remove benchmark matches from ``text`` and drop documents where they exceed ``max_coverage`` of the words.

    The column ``length``, if given, is set to the code point count of each modified text. Everything else is
    unchanged, including null and empty texts. Words that become adjacent after a removal are not matched again.
    """
    overlaps = find_overlaps(
        documents.select(F.struct("*").alias("row"), "doc_id", "text"),
        benchmark,
        window,
    )
    cleaned = F.col("row").withField("text", F.col("clean_text"))
    if length:
        cleaned = cleaned.withField(
            length, F.length("clean_text").cast(documents.schema[length].dataType)
        )
    filtered = overlaps.filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return filtered.select(
        F.when(F.col("n_hit") > 0, cleaned).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _with_matches(
    documents: DataFrame, shards: list[DataFrame], window: int, column: str
) -> DataFrame:
    """Add each shard's matches as JSON. Results are materialised only for matching texts, deduplicated by hash."""
    if not shards:
        return documents.withColumn(column, F.lit(None).cast("string"))
    join_key = unique_column_name(documents, "text_digest")
    hashed = documents.withColumn(join_key, F.sha2(to_utf8("text"), 256))

    def match_shard(items: DataFrame) -> DataFrame:
        overlap = _overlap_column(
            items, window, F.lit(None).cast(f"array<struct<{_MATCH_FIELDS}>>")
        )
        hits = hashed.select(join_key, overlap.alias("found")).filter("found.n_hit > 0")
        return cut_lineage(
            hits.select(
                join_key, F.col("found").dropFields("clean_text").alias("found")
            ).distinct()
        )

    grouped = reduce(DataFrame.union, map(match_shard, shards)).groupBy(join_key)
    match_lookup = cut_lineage(
        grouped.agg(F.to_json(F.collect_list("found")).alias(column))
    )
    return lookup_join(hashed, match_lookup, [join_key], spread=["doc_id"]).drop(
        join_key
    )


def _overlap_column(items: DataFrame, window: int, prior_matches: Column) -> Column:
    spark = items.sparkSession
    scanner = spark.sparkContext.broadcast(
        _OverlapScanner(
            [(item_id, bytes(text)) for item_id, text in items.collect()], window
        )
    )
    return map_texts(
        spark,
        lambda texts, prior: scanner.value.scan(texts, prior),
        _OVERLAP_SCHEMA,
        "text",
        prior_matches,
    )


@dataclass
class _DocumentMatches:
    """Accumulates the benchmark matches for one document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0

    def add(self, spans, item_ids, longest_match: int) -> None:
        self.spans.extend(spans)
        self.item_ids.update(item_ids)
        self.longest_match = max(self.longest_match, longest_match)

    def merged_spans(self) -> list[tuple[int, int]]:
        merged = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                start = merged[-1][0]
                end = max(end, merged.pop()[1])
            merged.append((start, end))
        return merged


class _OverlapScanner:
    """Matches texts against one benchmark shard. The automaton is built lazily, once per Python worker."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._window = window
        words = Words([text for _, text in items], PUNCTUATION_TABLE)
        encoded = _words_to_binary(words).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._symbols = encoded.indices.to_numpy()
        self._bounds = words.bounds
        self._shortest = int(words.counts[words.counts > 0].min(initial=window))

    @cached_property
    def _matcher(self) -> WindowMatcher:
        return WindowMatcher(
            [item.tolist() for item in np.split(self._symbols, self._bounds[1:-1])],
            self._window,
        )

    def scan(self, texts: list[bytes], prior_matches: pa.Array) -> pa.Array:
        words = Words(texts, PUNCTUATION_TABLE)
        matches_by_doc = self._findings(words)
        for doc_idx, match in zip(
            pc.list_parent_indices(prior_matches).to_pylist(),
            prior_matches.flatten().to_pylist(),
        ):
            spans = ((span["start"], span["end"]) for span in match["spans"])
            matches_by_doc[doc_idx].add(
                spans, match["item_ids"], match["longest_match"]
            )

        n_hit, longest_match = np.zeros((2, len(texts)), np.int64)
        item_ids, spans, clean_text = (
            [()] * len(texts),
            [()] * len(texts),
            [None] * len(texts),
        )
        for doc_idx, matches in matches_by_doc.items():
            spans[doc_idx] = matches.merged_spans()
            n_hit[doc_idx] = sum(end - start for start, end in spans[doc_idx])
            longest_match[doc_idx] = matches.longest_match
            item_ids[doc_idx] = sorted(matches.item_ids - {None})
            clean_text[doc_idx] = _remove_spans(
                spans[doc_idx], texts[doc_idx], words, doc_idx
            )
        arrays = (
            pa.array(item_ids, pa.list_(pa.string())),
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(clean_text, pa.binary()),
        )
        return pa.StructArray.from_arrays(
            [words.counts, n_hit, longest_match, *arrays], OVERLAP_COLUMNS
        )

    def _findings(self, words: Words) -> dict[int, _DocumentMatches]:
        """Match each run of in-vocabulary words; an out-of-vocabulary word would reset the automaton anyway."""
        symbols = (
            pc.index_in(_words_to_binary(words), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.concatenate([[False], symbols >= 0, [False]])
        continues_run = in_vocab[1:] & in_vocab[:-1]
        continues_run[words.bounds] = False
        starts = np.flatnonzero(in_vocab[1:] & ~continues_run)
        ends = np.flatnonzero(in_vocab[:-1] & ~continues_run)
        meets_min_length = ends - starts >= self._shortest

        matches_by_doc = defaultdict(_DocumentMatches)
        for run_start, run_end in zip(
            starts[meets_min_length].tolist(), ends[meets_min_length].tolist()
        ):
            spans, item_indices, longest_match = self._matcher.match(
                symbols[run_start:run_end].tolist()
            )
            if spans:
                doc_idx = (
                    int(np.searchsorted(words.bounds, run_start, side="right")) - 1
                )
                offset = run_start - int(words.bounds[doc_idx])
                doc_spans = ((start + offset, end + offset) for start, end in spans)
                matches_by_doc[doc_idx].add(
                    doc_spans,
                    map(self._item_ids.__getitem__, item_indices),
                    longest_match,
                )
        return matches_by_doc


def _words_to_binary(words: Words) -> pa.Array:
    return ragged.to_binary_array(
        words.data[words.data != SPACE],
        ragged.sizes_to_offsets(words.ends - words.starts),
    )


def _remove_spans(
    spans: list[tuple[int, int]], text: bytes, words: Words, doc_idx: int
) -> bytes:
    starts, ends = (np.array(spans) + words.bounds[doc_idx]).T
    byte_starts = words.starts[starts] - words.origins[doc_idx]
    byte_ends = words.ends[ends - 1] - words.origins[doc_idx]
    return b"\n".join(
        text[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(text)])
    )
