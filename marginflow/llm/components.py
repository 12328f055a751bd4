"""Distributed connected components for graphs that don't fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.joins import lookup
from marginflow.sources.scratch import stage


def find_component_roots(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has the columns `low` and `high`, with `low < high`. Pass a previous result as
    `initial_roots` to update it incrementally; the edges must then connect its roots.

    Each iteration links every node to its smallest neighbour, flattens the trees by pointer jumping
    and contracts them. The node count at least halves every two iterations. Every step supports
    partial aggregation or is a splittable join, so no single task has to collect all neighbours of
    a high-degree node.
    """
    edges = stage(edges, "edges")
    roots = initial_roots if initial_roots is not None else _min_parents(edges).limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(roots.unionByName(_min_parents(edges)))
        endpoint_roots = with_roots(
            with_roots(edges, roots, "low", "one"), roots, "high", "other"
        )
        contracted_edges = endpoint_roots.filter("one <> other").select(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        edges = stage(contracted_edges.distinct(), "edges")
    return roots


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add `root_col` with the root of each row's node. Nodes not in `roots` map to themselves."""
    lookup_df = roots.select(
        F.col("node").alias(node_col), F.col("root").alias(root_col)
    )
    return lookup(df, lookup_df, [node_col]).withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = stage(with_roots(parents, parents, "root", "above"), "parents")
        parents = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter("above <> root").isEmpty():
            return parents
