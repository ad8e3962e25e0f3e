"""Document-level and host-level quality rules, using only built-in Spark functions.

If most of a host's documents fail the rules, its remaining documents are rejected too. To avoid rejecting a small
host based on a few documents, each host's failure rate is shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookups import lookup_join, unique_column_name
from tickloom.session import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Keep the prior at least as strong as a uniform prior, but not so strong that it overrides a large host's own data.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class DocumentRules:
    """A document fails if it has fewer than ``min_words`` words, or too many words in repeated n-grams."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, with an effective sample size of ``strength`` documents."""

    mean: float
    strength: float

    def shrink(self, num_failures: Column, num_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.mean * self.strength) / (
            num_documents + self.strength
        )


def measure(documents: DataFrame, rules: DocumentRules = DocumentRules()) -> DataFrame:
    """Add the ``MEASURES`` columns for ``text``, and ``base_failed``. Words are split on spaces and ASCII 9 to 13.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated n-gram. All
    metrics are 0 for null or empty text. Rows are processed independently, in time near linear in the text length.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, f"[{SYMBOLS}]+", "")),
            _let(lines, _count_duplicates),
            _count_repeated_words(words, rules.repeat_window),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(MEASURES, values))
        )

    # Use a generator (explode) so the metrics are evaluated once, however often later steps reference them.
    metrics_col = unique_column_name(documents, "measures")
    metrics_df = documents.withColumn(
        metrics_col, F.explode(F.transform(F.array(words), compute_metrics))
    )
    metrics = {name: F.col(metrics_col)[name] for name in MEASURES}
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    return metrics_df.withColumns(
        metrics
        | {"base_failed": (metrics["n_words"] < rules.min_words) | is_repetitive}
    ).drop(metrics_col)


def add_host_verdicts(
    metrics_df: DataFrame, host: str | Column = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate`` (smoothed), ``host_rejected`` and ``kept`` to rows with ``doc_id`` and ``base_failed``.

    A row is kept if both it and its host pass; a rate of exactly ``max_failure_rate`` passes. Rows with a null host
    get a null rate and depend only on ``base_failed``. Duplicate rows all count towards the rate. The input is
    materialised once with all its columns, so drop unneeded columns first.
    """
    join_key = unique_column_name(metrics_df, "host_key")
    host = F.col(host) if isinstance(host, str) else host
    keyed_df = cut_lineage(
        metrics_df.withColumn(join_key, host.cast("string")).drop("host_failure_rate")
    )
    counts = F.count("*").alias("documents"), F.count_if("base_failed").alias(
        "failures"
    )
    host_counts_df = cut_lineage(
        keyed_df.filter(F.col(join_key).isNotNull()).groupBy(join_key).agg(*counts)
    )
    rate = fit_prior(host_counts_df).shrink(F.col("failures"), F.col("documents"))

    joined_df = lookup_join(
        keyed_df,
        host_counts_df.select(join_key, rate.alias("host_failure_rate")),
        [join_key],
        spread=["doc_id"],
    ).drop(join_key)
    is_rejected = F.coalesce(
        F.col("host_failure_rate") > max_failure_rate, F.lit(False)
    )
    return joined_df.withColumns(
        {"host_rejected": is_rejected, "kept": ~F.col("base_failed") & ~is_rejected}
    )


def apply_rules(
    documents: DataFrame,
    host: str = "source",
    rules: DocumentRules = DocumentRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the documents that pass both the document-level and host-level rules, with all columns unchanged.

    Only verdicts are materialised, not texts. They are joined back on a composite key, so ids need not be unique.
    """
    join_key = unique_column_name(documents, "row_key")
    key_expr = F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text", host)))
    metrics_df = measure(
        documents.select(
            key_expr.alias(join_key), "doc_id", "text", F.col(host).alias("host")
        ),
        rules,
    )
    verdicts_df = add_host_verdicts(
        metrics_df.select(join_key, "doc_id", "host", "base_failed"),
        "host",
        max_failure_rate,
    )
    rejected_df = verdicts_df.filter("NOT kept").select(join_key).distinct()
    return lookup_join(
        documents.withColumn(join_key, key_expr),
        rejected_df,
        [join_key],
        how="left_anti",
    ).drop(join_key)


def fit_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``failures`` and ``documents`` counts by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The strength is estimated from
    the variance in excess of sampling noise, falling back to ``WEAKEST_PRIOR`` if hosts are too few or too small.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if variance is None or noise == 1 or mean in (0, 1):
        return BetaPrior(mean or 0.0, WEAKEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words covered by repeated n-grams. Most texts have no duplicate hashes and skip the exact comparison."""
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, ngram_size)),
        )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (prev_ngram["text"] == ngram["text"]) | (
                next_ngram["text"] == ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, index: F.least(
                start - F.get(repeated_starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    num_duplicate_hashes = _let(
        _let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        _count_duplicates,
    )
    exact_count = _let(
        _let(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(num_duplicate_hashes == 0, 0)
        .otherwise(exact_count)
    )
