"""Distributed union-find implemented using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from spendsift.llm.scratch import ScratchStore
from spendsift.operators.skew import salted_join


def find_roots(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same type. Parent pointers always lead to smaller nodes.
    The union step attaches a node and its other parents to its smallest parent, and path
    compression replaces each parent with the grandparent. Both repeat until every component is a
    star, which takes a logarithmic number of iterations (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).
    """
    node_cols = edges.columns
    directed_edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    parents = scratch.store(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(parents):
        previous = parents
        parents = scratch.store(_union_sets(_compress_paths(parents)))
        scratch.drop(previous)
    return parents


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    """Add the ``root`` of ``node_col`` to a materialized ``df``, defaulting to the node itself."""
    joined = salted_join(
        df, roots.toDF(node_col, "root"), [node_col], [salt_col], "left"
    )
    return joined.withColumn("root", coalesce("root", node_col))


def _min_parent_per_node(parents: DataFrame) -> DataFrame:
    return parents.groupBy("node").agg(F.min("root").alias("smallest"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    targets = parents.toDF("node", "target")
    return with_root(targets, _min_parent_per_node(parents), "target", "node").select(
        "node", "root"
    )


def _union_sets(parents: DataFrame) -> DataFrame:
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = parents.join(_min_parent_per_node(parents), "node")
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(parents: DataFrame) -> bool:
    """Return whether no node has multiple parents or is both a child and a parent."""
    endpoints = parents.select(
        posexplode(array("node", "root")).alias("is_target", "end")
    )
    role_count = count_if(col("is_target") == 0) + F.max("is_target")
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
