"""Distributed connected components using small-star steps (Kiveris et al., 2014) and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from prepmill.operators.lookups import join_lookup
from prepmill.workspace import materialize


def _min_parents(edges_df: DataFrame) -> DataFrame:
    bounds_df = edges_df.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.max("parent").alias("highest")
    )
    return materialize(bounds_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for every non-root node, where the root is the smallest node in the component.

    Each edge (`node`, `parent`) must point to a smaller node; duplicates are allowed. Each iteration links a node's
    parents to its minimum parent, then redirects every edge to its parent's minimum parent, halving path lengths. No
    step adds edges or collects a node's neighbours, so high-degree nodes cost no more than others.
    """
    edges_df = materialize(edges_df)
    while True:
        bounds_df = _min_parents(edges_df)
        jumps_df = bounds_df.select(
            col("node").alias("parent"), col("lowest").alias("onward")
        )
        if (
            bounds_df.where("lowest < highest").isEmpty()
            and join_lookup(edges_df, jumps_df, ["parent"], "inner").isEmpty()
        ):
            return bounds_df.select("node", col("lowest").alias("root"))
        star_df = join_lookup(edges_df, bounds_df.drop("highest"), ["node"]).select(
            when(col("parent") == col("lowest"), col("node"))
            .otherwise(col("parent"))
            .alias("node"),
            col("lowest").alias("parent"),
        )
        redirected_df = join_lookup(star_df, jumps_df, ["parent"]).select(
            "node", coalesce("onward", "parent").alias("parent")
        )
        edges_df = materialize(redirected_df.distinct())
