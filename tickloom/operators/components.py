"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookups import lookup_join
from tickloom.session import cut_lineage


def find_component_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to its root, the minimum node of its component, returned as ``parent``.

    ``edges`` has the columns ``graph_keys``, ``node`` and ``parent``, with ``parent < node``. Each value
    of ``graph_keys`` identifies a separate graph. Root nodes have no output row. The edges of a high-degree
    node are never collected in a single task, and no step increases the edge count.
    """
    edges = cut_lineage(edges)
    while not _is_star_forest(edges, graph_keys):
        edges = cut_lineage(
            _small_star(cut_lineage(_large_star(edges, graph_keys)), graph_keys)
        )
    return edges.distinct()


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Check whether all edges incident to each node, as either child or parent, have the same parent."""
    endpoints_df = edges.select(
        *graph_keys, "parent", F.explode(F.array("parent", "node")).alias("end")
    )
    parents_df = endpoints_df.groupBy(*graph_keys, "end").agg(
        (F.min("parent") < F.max("parent")).alias("differ")
    )
    return not parents_df.filter("differ").count()


def _min_parents(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents_df = _min_parents(edges, graph_keys).withColumnRenamed(
        "node", "parent"
    )
    joined_df = lookup_join(
        edges, grandparents_df, [*graph_keys, "parent"], spread=["node"]
    )
    return joined_df.select(
        *graph_keys, "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(
        edges,
        _min_parents(edges, graph_keys),
        [*graph_keys, "node"],
        spread=["parent"],
        how="inner",
    )
    return joined_df.select(
        *graph_keys, child.alias("node"), F.col("least").alias("parent")
    )
