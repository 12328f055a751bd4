"""Traversal of parent-child hierarchies of unknown depth."""

from pyspark.sql import DataFrame

from marginflow.operators.columns import aggregate_by
from marginflow.sources.scratch import stage


def find_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Compute the transitive closure of a (node, parent) table as (node, ancestor, distance) rows.

    Each node is its own ancestor. Traversal stops at a null or unknown parent, or on a cycle. Each
    iteration doubles the distance covered, so a depth of d takes about log2(d) iterations.
    """
    valid_parents_df = nodes_df.selectExpr("node AS parent")
    edges_df = nodes_df.filter("parent <> node").join(
        valid_parents_df, "parent", "left_semi"
    )
    paths_df = nodes_df.selectExpr(
        "node", "node AS ancestor", "0 AS distance"
    ).unionByName(edges_df.selectExpr("node", "parent AS ancestor", "1 AS distance"))
    max_distance = 1
    while True:
        frontier_df = paths_df.filter(f"distance = {max_distance}").selectExpr(
            "node", "ancestor AS via"
        )
        if frontier_df.isEmpty():
            return paths_df
        next_hops_df = paths_df.selectExpr(
            "node AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        extended_df = paths_df.unionByName(
            frontier_df.join(next_hops_df, "via").drop("via")
        )
        paths_df = stage(
            aggregate_by(extended_df, ["node", "ancestor"], distance="min(distance)"),
            "paths",
        )
        max_distance *= 2
