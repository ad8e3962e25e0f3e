"""Allow or block URLs by host and path rules, using a sort-merge range join.

The rule ``example.net/en/`` gets the key ``net.example//en/`` and matches the interval of keys with that prefix. A URL
has one probe key for its host and each parent domain. Rules and probes are sorted together, and a sweep tracks the
open nested intervals on a stack. Neither side is broadcast, so the rule table can be as large as the URL table, and a
skewed host or URL is spread across as many partitions as needed.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tasks import map_texts
from tickloom.llm.urls import lower_ascii, url_host, url_path
from tickloom.operators.lookups import unique_column_name
from tickloom.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLED_KEY = 2048
_KEY_UPPER_BOUND = b"\xff"
_RULE_ROW = -1
_MATCH_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "rule": pa.string(),
        "depth": pa.int32(),
        "verdict": pa.string(),
    }
)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` (or null), and the ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence, then the deeper host, then block over allow.
    Unmatched URLs, including null URLs and those without ``://``, get the ``default`` verdict. Rules without a host or
    verdict are ignored, and a null path is treated as empty. Duplicate page rows are kept and evaluated independently.
    """
    row_id_col = unique_column_name(pages_df, "url_row")
    new_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        row_id_col: F.monotonically_increasing_id(),
    }
    parsed_df = cut_lineage(pages_df.drop("rule", "verdict").withColumns(new_columns))
    intervals_df = _build_rule_intervals(rules_df)
    probes_df = _build_probe_keys(
        parsed_df.select(F.col(row_id_col).alias("row"), "host", "path"),
        intervals_df.agg(F.max("depth")).first()[0],
    )

    matches_df = _range_partition_and_sort(intervals_df, probes_df).mapInArrow(
        _match_intervals, "row long, rule string, depth int, verdict string"
    )
    precedence = F.struct(F.length("rule").alias("length"), "depth", "verdict", "rule")
    best_match_df = matches_df.groupBy(F.col("row").alias(row_id_col)).agg(
        F.max(precedence).alias("best")
    )
    result_df = parsed_df.join(
        best_match_df.select(row_id_col, "best.rule", "best.verdict"),
        row_id_col,
        "left",
    ).drop(row_id_col)
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _reversed_labels(host: str | Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _url_key(reversed_labels: Column, path: str | Column) -> Column:
    return (
        F.concat(F.array_join(reversed_labels, "."), F.lit("/"), path)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules_df: DataFrame) -> DataFrame:
    host = lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    labels = _reversed_labels(host)
    valid_rules_df = rules_df.filter(
        host.rlike(r"\A[^/]+\z") & F.col("verdict").isNotNull()
    )
    columns = (
        _url_key(labels, path),
        F.concat(host, path).alias("rule"),
        F.size(labels).alias("depth"),
        "verdict",
    )
    return valid_rules_df.select(
        *columns, F.lit(_RULE_ROW).cast("long").alias("row")
    ).distinct()


def _build_probe_keys(urls_df: DataFrame, max_rule_depth: int | None) -> DataFrame:
    """Build a probe key for the host and each parent domain, up to ``max_rule_depth`` labels."""
    labels_df = urls_df.withColumn("labels", _reversed_labels("host"))
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_rule_depth or 1)))
    return labels_df.withColumn("depth", F.explode(depths)).select(
        _url_key(F.slice("labels", 1, "depth"), "path"), "row"
    )


def _range_partition_and_sort(
    intervals_df: DataFrame, probes_df: DataFrame
) -> DataFrame:
    """Sort the keys into balanced range partitions, replicating each interval to every partition it overlaps."""
    spark = probes_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events_df = intervals_df.unionByName(probes_df, allowMissingColumns=True)
    stride = events_df.count() // (_SAMPLES_PER_RANGE * n_partitions) + 1
    sample_df = events_df.filter(F.xxhash64("key", "row") % stride == 0).select(
        F.substring("key", 1, _MAX_SAMPLED_KEY), "row"
    )
    sample = sorted((bytes(key), row_id) for key, row_id in sample_df.collect())
    boundaries = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def assign_partitions(keys: list[bytes], row_ids: pa.Array) -> pa.Array:
        partition_ids = []
        for key, row_id in zip(keys, row_ids.to_pylist()):
            first = bisect_right(boundaries, (key, row_id))
            last = (
                bisect_right(boundaries, (key + _KEY_UPPER_BOUND, row_id))
                if row_id == _RULE_ROW
                else first
            )
            partition_ids.append(list(range(first, last + 1)))
        return pa.array(partition_ids, pa.list_(pa.int32()))

    assigned_df = events_df.withColumn(
        "range", map_texts(spark, assign_partitions, "array<int>", "key", "row")
    )
    partitioned_df = assigned_df.withColumn(
        "range", F.explode("range")
    ).repartitionById(len(boundaries) + 1, "range")
    return partitioned_df.sortWithinPartitions("key", "row").select(
        "key", "row", "rule", "depth", "verdict"
    )


def _match_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost open interval. The stack size is bounded by the rule nesting depth."""
    stack: list[tuple[bytes, tuple]] = []
    for batch in batches:
        matches = []
        for key, row_id, *rule in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row_id != _RULE_ROW:
                if stack:
                    matches.append((row_id, *stack[-1][1]))
            elif stack and stack[-1][0] == key:
                stack[-1] = max(stack[-1], (key, tuple(rule)))
            else:
                stack.append((key, tuple(rule)))
        if matches:
            yield pa.record_batch(list(map(list, zip(*matches))), _MATCH_SCHEMA)
