"""Distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.session import get_rows_per_salt
from seqforge.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `pairs_df` is an edge list with two long columns. Self-loops and edges with a null endpoint are
    ignored. Root nodes have no output row.

    Every edge points from a node to a smaller parent. Each iteration unions a node's parents under
    the smallest one and applies one step of pointer jumping. This never adds edges, halves the
    tree depth, and avoids collecting a node's neighbours in one place. The loop ends when every
    component is a star. Each iteration is materialized to avoid recomputation.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    edges_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("parent"),
        F.hash(src, dst).alias("origin"),
    )
    while True:
        edges_df = materialize(edges_df, "links")
        nodes_df = materialize(_find_unconverged_or_hot_nodes(edges_df), "unsettled")
        updates_df = nodes_df.filter(F.col("target").isNotNull()).select(
            "node", "target"
        )
        if updates_df.isEmpty():
            return edges_df.select("node", F.col("parent").alias("root")).distinct()
        hot_keys = find_hot_keys(nodes_df, ["node"])

        has_smaller_parent = F.col("target") < F.col("parent")
        merged_df = skew_join(
            edges_df, updates_df, ["node"], ["origin"], "left", hot_keys
        ).select(
            F.when(has_smaller_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("child"),
            F.coalesce("target", "parent").alias("node"),
            "origin",
        )
        edges_df = skew_join(
            merged_df, updates_df, ["node"], ["origin"], "left", hot_keys
        ).select(
            F.col("child").alias("node"),
            F.coalesce("target", "node").alias("parent"),
            "origin",
        )


def with_component_root(
    df: DataFrame, components_df: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add `root_col` with the component root of `node_col`. An isolated node is its own root."""
    roots_df = components_df.select(
        F.col("node").alias(node_col), F.col("root").alias(root_col)
    )
    return df.join(roots_df, node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _find_unconverged_or_hot_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that are unconverged or hot keys, with their degree as `count`.

    A node is unconverged if it has multiple parents, or both a parent and a child. For these
    nodes, `target` is the smallest parent; otherwise it is null.
    """
    as_child = F.struct("node", "parent")
    as_parent = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints_df = edges_df.select(F.inline(F.array(as_child, as_parent)))
    is_unconverged = (F.min("parent") < F.max("parent")) | (
        F.count("parent") < F.count("*")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.when(is_unconverged, F.min("parent")).alias("target"),
        F.count("*").alias("count"),
    )
    is_hot = F.col("count") > get_rows_per_salt(edges_df.sparkSession)
    return nodes_df.filter(F.col("target").isNotNull() | is_hot)
