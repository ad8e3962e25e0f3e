"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Assign nodes whose sketches match in a band to the same bucket.
3. Compare each node with the pivot (most central node) of each of its buckets. This takes linear work and connects
   near-duplicate clusters of any size.
4. Resolve buckets that still span multiple components exactly. Prune nodes that share too few shingles with other
   components to match, including pages that share only boilerplate. Then compare the nodes outside the largest
   component with all other members, in tiles.

Bucket sizes are not capped, and no task has to hold an entire bucket.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.set_links import find_verified_links
from tickloom.llm.sketches import (
    compute_band_keys,
    compute_similarity_sketches,
    compute_fingerprints,
    build_shingle_sets,
)
from tickloom.llm.tasks import map_texts
from tickloom.operators.components import find_component_roots
from tickloom.operators.lookups import lookup_join, unique_column_name
from tickloom.session import cut_lineage, run_concurrently, materialize_result

TILE_SETS, TILE_SHINGLES = 128, 1 << 20
_SKETCH_SCHEMA = "struct<fingerprint: binary, n_shingles: long, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Words are split on whitespace, with ASCII letters lower-cased. The sketch has enough bands of
    ``band_size`` bins that a pair exactly at the threshold is missed with a probability of about ``miss_probability``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_probability: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )

    def sketch(self, texts: list[bytes]) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        keys = compute_band_keys(
            compute_similarity_sketches(shingles, offsets, self.bands * self.band_size),
            self.band_size,
        )
        row_indices = np.arange(len(offsets))
        fields = {
            "fingerprint": ragged.to_binary_array(
                compute_fingerprints(shingles, offsets).ravel(), 2 * row_indices
            ),
            "n_shingles": np.diff(offsets),
            "buckets": ragged.to_lists(keys.ravel(), self.bands * row_indices),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def full_sets(self, texts: list[bytes]) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        return ragged.to_lists(shingles.view(np.int64), offsets)


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts have no shingles and never
    match. Rows that share a ``doc_id`` are evaluated independently, and null ids sort last. Other columns are
    dropped. Every link is verified against the full sets of 64-bit shingle hashes.
    """
    rows = _assign_groups(documents, similarity).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("component_id", "doc_id").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each group unchanged.

    If that row is repeated, one copy is kept. Texts with no words are never grouped and are all kept.
    """
    key_col = unique_column_name(documents, "row_key")
    is_first_col = unique_column_name(documents, "is_first")
    grouped = _assign_groups(documents, similarity).filter(
        F.col("first_key").isNotNull()
    )
    flags = grouped.select(
        F.col("row_key").alias(key_col),
        (F.col("row_key") == F.col("first_key")).alias(is_first_col),
    )
    flagged = lookup_join(
        documents.withColumn(key_col, _row_key()),
        cut_lineage(flags.distinct()),
        [key_col],
    )
    return (
        flagged.filter(F.col(is_first_col).isNull())
        .unionByName(flagged.filter(is_first_col).dropDuplicates([key_col]))
        .drop(key_col, is_first_col)
    )


def _row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash, since ids may not be unique."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every row with its group's ``component_id`` and ``first_key``, both null for rows without duplicates."""
    sketch = map_texts(
        documents.sparkSession, similarity.sketch, _SKETCH_SCHEMA, "text"
    )
    sketched = documents.select(
        "doc_id", _row_key().alias("row_key"), sketch.alias("sketch")
    )
    rows = cut_lineage(
        sketched.select(
            "doc_id",
            "row_key",
            F.monotonically_increasing_id().alias("node"),
            "sketch.*",
        )
    )
    groups = materialize_result(
        lambda: _find_group_representatives(documents, rows, similarity)
    )
    return lookup_join(rows, groups, ["fingerprint"], spread=["node"])


def _first_row_agg(*columns: str) -> Column:
    return F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key", *columns)
    ).alias("first")


def _find_group_representatives(
    documents: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each shingle set fingerprint in a multi-row group to the group's first row."""
    by_fingerprint = rows.filter("n_shingles > 0").groupBy("fingerprint")
    deduplicated = by_fingerprint.agg(
        _first_row_agg("node", "n_shingles", "buckets"), F.count("*").alias("copies")
    )
    nodes = cut_lineage(deduplicated.select("fingerprint", "copies", "first.*"))

    roots = find_component_roots(_find_similarity_edges(documents, nodes, similarity))
    linked_nodes = roots.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    ).distinct()
    grouped = lookup_join(nodes, linked_nodes, ["node"]).filter(
        "parent IS NOT NULL OR copies > 1"
    )
    members = cut_lineage(
        grouped.selectExpr(
            "fingerprint", "doc_id", "row_key", "coalesce(parent, node) AS root"
        )
    )
    first_rows = members.groupBy("root").agg(_first_row_agg())
    first_rows = first_rows.selectExpr(
        "root", "first.doc_id AS component_id", "first.row_key AS first_key"
    )
    return lookup_join(
        members.select("fingerprint", "root"),
        first_rows,
        ["root"],
        spread=["fingerprint"],
    ).drop("root")


def _find_similarity_edges(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges, each from a ``node`` to a smaller ``parent``, that connect all similar nodes."""
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = cut_lineage(banded.groupBy("bucket").count().filter("count > 1"))
    # Each node has one row per band. Centrality sums the bucket sizes, because the original of many near-duplicates
    # falls in the largest bucket of each band.
    by_node = lookup_join(
        banded, shared_buckets, ["bucket"], spread=["node"], how="inner"
    ).groupBy("node")
    scored = by_node.agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("buckets")
    )
    candidates = cut_lineage(
        scored.join(nodes.select("node", "row_key", "n_shingles"), "node")
    )

    jobs = partial(_compute_shingle_sets, documents, candidates, similarity), partial(
        _get_non_pivot_members, candidates
    )
    shingle_sets, non_pivots = run_concurrently(nodes.sparkSession, jobs)
    links = cut_lineage(
        find_verified_links(
            _build_star_tiles(non_pivots), shingle_sets, similarity.percent
        )
    )

    unresolved = _filter_mixed_buckets(_with_components(non_pivots, links, candidates))
    if not unresolved.isEmpty():
        unresolved = _filter_mixed_buckets(
            _prune_by_overlap_bound(unresolved, shingle_sets, similarity.percent)
        )
    if not unresolved.isEmpty():
        links = links.union(
            find_verified_links(
                cut_lineage(_build_bucket_tiles(unresolved)),
                shingle_sets,
                similarity.percent,
            )
        )
    return links.select(
        F.greatest("probe", "other").alias("node"),
        F.least("probe", "other").alias("parent"),
    )


def _compute_shingle_sets(
    documents: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for candidates only, as storing all sets would take more space than the corpus."""
    texts = documents.select(_row_key().alias("row_key"), "doc_id", "text")
    matched = lookup_join(
        texts, candidates.select("row_key", "node"), ["row_key"], how="inner"
    )
    shingles = map_texts(
        documents.sparkSession, similarity.full_sets, "array<long>", "text"
    )
    return cut_lineage(
        matched.select("node", "text")
        .dropDuplicates(["node"])
        .select("node", shingles.alias("shingles"))
    )


def _most_central_node() -> Column:
    return F.max(F.struct("centrality", "node"))


def _get_non_pivot_members(candidates: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members with its ``pivot`` (most central node) and the pivot's ``centrality``."""
    members = candidates.select(
        "node", "n_shingles", "centrality", F.explode("buckets").alias("bucket")
    )
    central_nodes = members.groupBy("bucket").agg(_most_central_node().alias("leader"))
    pivots = central_nodes.selectExpr(
        "bucket", "leader.node AS pivot", "leader.centrality"
    )
    return cut_lineage(
        lookup_join(
            members.drop("centrality"), pivots, ["bucket"], spread=["node"]
        ).filter("node != pivot")
    )


def _build_star_tiles(non_pivots: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot, as the probe, with the other members of its buckets.

    The pivot's centrality is an upper bound on the number of those members, so it determines the tile count.
    """
    with_blocks = non_pivots.withColumn(
        "blocks", F.ceil(F.col("centrality") / TILE_SETS)
    )
    tile_id = F.xxhash64("pivot", _node_block_id("blocks"))
    roles = F.create_map(F.lit(True), "pivot", F.lit(False), "node")
    tiles = with_blocks.select(
        tile_id.alias("tile"), F.explode(roles).alias("is_probe", "node")
    )
    return tiles.distinct().withColumn("component", F.col("node"))


def _with_components(
    non_pivots: DataFrame, links: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Set each node's ``component`` to its most central linked pivot, falling back to its own id."""
    pivots = candidates.select("node", "centrality")
    pivot_links = lookup_join(
        links.withColumnRenamed("probe", "node"), pivots, ["node"], spread=["other"]
    )
    components = pivot_links.groupBy(F.col("other").alias("node")).agg(
        _most_central_node()["node"].alias("component")
    )
    joined = lookup_join(non_pivots, components, ["node"])
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum set size as ``smallest``."""
    members = cut_lineage(members.select("bucket", "node", "n_shingles", "component"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), _has_multiple_components()
    )
    return cut_lineage(
        lookup_join(
            members,
            bucket_stats.filter("is_mixed"),
            ["bucket"],
            spread=["node"],
            how="inner",
        )
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with another component in their bucket.

    A set's overlap with any node in another component is at most the number of its shingles found in other components.
    """
    member_sets = lookup_join(
        shingle_sets,
        members.select("node", "component").distinct(),
        ["node"],
        how="inner",
    )
    shingles = cut_lineage(member_sets).select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared = cut_lineage(
        shingles.groupBy("shingle")
        .agg(_has_multiple_components())
        .filter("is_mixed")
        .select("shingle")
    )
    overlaps = (
        lookup_join(shingles, shared, ["shingle"], spread=["node"], how="left_semi")
        .groupBy("node")
        .count()
    )

    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("count"), F.lit(0)
    )
    return lookup_join(members, overlaps, ["node"]).filter(
        100 * F.col("count") >= percent * min_union_size
    )


def _build_bucket_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare the members outside each bucket's largest component with all bucket members.

    Tile ids are derived from bucket membership, so identical buckets in different bands are compared only once.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("sets"),
        F.sum("n_shingles").alias("volume"),
        F.bit_xor(F.xxhash64("node")).alias("name"),
    )
    largest = F.max(F.struct("sets", "volume", "component"))
    grids = component_stats.groupBy("bucket").agg(
        F.bit_xor("name").alias("name"),
        largest["component"].alias("largest"),
        _blocks(
            F.sum("sets") - largest["sets"], F.sum("volume") - largest["volume"]
        ).alias("rows"),
        _blocks(F.sum("sets"), F.sum("volume")).alias("columns"),
    )
    with_grid = lookup_join(members, grids, ["bucket"], spread=["node"])
    member_cols = "name", "node", "component"
    probe_members = with_grid.filter("component != largest")
    probes = probe_members.select(
        *member_cols, F.lit(True), _node_block_id("rows"), _explode_block_ids("columns")
    )
    targets = with_grid.select(
        *member_cols,
        F.lit(False),
        _explode_block_ids("rows"),
        _node_block_id("columns")
    )
    tiles = probes.union(targets).toDF(*member_cols, "is_probe", "row", "column")
    return tiles.select(
        F.xxhash64("name", "row", "column").alias("tile"),
        "is_probe",
        "node",
        "component",
    ).distinct()


def _blocks(n_sets: Column, n_shingles: Column) -> Column:
    return F.least(
        n_sets, F.ceil(F.greatest(n_sets / TILE_SETS, n_shingles / TILE_SHINGLES))
    )


def _node_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _explode_block_ids(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
