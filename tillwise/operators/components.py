"""Compute connected components by randomized graph contraction.

Each iteration maps every node to the locally reachable node with the lowest random priority,
which shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Even long chains therefore converge in a logarithmic number
of iterations. No step collects a node's neighbours, so high-degree nodes are safe.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from tillwise.operators.joins import join_summary
from tillwise.operators.kernels import link_locally
from tillwise.sources.scratch import materialize

# Number of Arrow batches of edges that a task processes at a time, which bounds its memory use.
BATCHES_AT_ONCE = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node id) and the component ``size``.

    ``nodes`` has one column of distinct bigint ids, and ``edges`` has two columns of those ids.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_representatives(edges, seed=len(mappings)))
        relabelled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(_normalize_edges(relabelled_edges.select("new_a", "new_b")))
        mappings.append(mapping)

    # Later mappings are smaller, so composing them in reverse processes each row only once.
    *earlier_mappings, roots = [
        nodes.toDF("node").withColumn("root", col("node")),
        *mappings,
    ]
    for mapping in reversed(earlier_mappings):
        roots = mapping.join(roots.toDF("root", "final"), "root", "left").select(
            "node", coalesce("final", "root").alias("root")
        )
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_summary(roots, components, "root").select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.toDF("x", "y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
    return ordered_edges.where("a != b").distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable through any one task's local edges."""

    def priority(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    return (
        edges.select(
            "a",
            "b",
            priority("a").alias("priority_a"),
            priority("b").alias("priority_b"),
        )
        .mapInArrow(
            partial(link_locally, batches_at_once=BATCHES_AT_ONCE),
            "node long, root long",
        )
        .groupBy("node")
        .agg(min_by("root", priority("root")).alias("root"))
    )
