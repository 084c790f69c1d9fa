"""Connected components and shortest paths for graphs stored as DataFrames.

In both algorithms, each task processes its partition in bounded-size chunks, so one distributed
iteration propagates much further than a single edge. Node IDs are integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, shiftright

from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize

# A route is packed into one integer: hop count in the high bits, origin ID in the low bits. The
# minimum route is therefore the shortest, with ties broken by the smallest origin.
_ORIGIN_BITS = 40
_ONE_HOP = 2**_ORIGIN_BITS
_NO_ROUTE = 2**62

# Approximate number of graph rows that a task holds in memory at a time.
ROWS_PER_CHUNK = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its smallest node.

    ``edges`` has two numeric columns. Each node points to parents with smaller IDs, and two steps
    alternate until every component is a star: merging each node's parents, and pointer jumping
    from parent to grandparent. These are the small-star and large-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a long chain takes
    a logarithmic number of iterations. The merge also unions any other nodes that are connected
    within the same chunk.
    """
    endpoint_cols = edges.columns
    pointers = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("component")
    )
    while True:
        # Merge map-side so that each node has at most one pointer per chunk before the shuffle.
        by_node = (
            _merge_in_chunks(pointers).repartition("node").sortWithinPartitions("node")
        )
        pointers = materialize(_merge_in_chunks(by_node, whole=["node"]))
        if _is_star_forest(pointers):
            roots = pointers.select(
                col("component").alias("node"), "component"
            ).distinct()
            return pointers.unionByName(roots)
        min_parents = (
            pointers.groupBy("node").agg(F.min("component")).toDF("component", "onward")
        )
        pointers = salted_join(
            pointers, min_parents, ["component"], ["node"], "left"
        ).select("node", coalesce("onward", "component").alias("component"))


def find_nearest_origins(cliques: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and nearest ``origin`` for each clique node reachable from an origin.

    ``cliques`` has one row per member ``node``. A clique is keyed by its ``anchor``, which is one
    of its members, and a ``tag``. Node IDs must be below 2**40, and ``origins`` lists the start
    nodes. Ties are broken by the smallest origin.

    A component that fits in one chunk is solved in a single pass. Larger components are
    partitioned by clique and iterated until all chunks converge on the same routes.
    """
    components = connected_components(cliques.select("anchor", "node"))
    initial_routes = origins.select("node", col("node").alias("route"))
    nodes = components.join(initial_routes, "node", "left").fillna({"route": _NO_ROUTE})
    members = materialize(salted_join(cliques, nodes, ["node"], ["anchor", "tag"]))
    large_components = materialize(
        members.groupBy("component").count().where(col("count") > ROWS_PER_CHUNK)
    )
    small_component_rows = members
    large_component_rows = None
    if not large_components.isEmpty():
        small_component_rows, large_component_rows = (
            salted_join(members, large_components, ["component"], ["node"], how)
            for how in ("left_anti", "left_semi")
        )
    routes = _min_route_per_node(_relax_routes(small_component_rows, ["component"]))
    while large_component_rows is not None:
        large_component_rows = materialize(
            _relax_routes(large_component_rows, ["anchor", "tag"])
        )
        best_routes = materialize(_min_route_per_node(large_component_rows))
        if best_routes.where(~col("agreed")).isEmpty():
            routes = routes.union(best_routes)
            break
        large_component_rows = salted_join(
            large_component_rows.drop("route"), best_routes, ["node"], ["anchor", "tag"]
        )
    return routes.where(col("route") < _NO_ROUTE).select(
        "node",
        shiftright("route", _ORIGIN_BITS).cast("int").alias("hops"),
        (col("route") % _ONE_HOP).alias("origin"),
    )


def _min_route_per_node(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(
        F.min("route").alias("route"),
        (F.min("route") == F.max("route")).alias("agreed"),
    )


def _relax_routes(members: DataFrame, whole: Sequence[str]) -> DataFrame:
    """Propagate routes through the cliques in each chunk until no route improves."""

    def relax_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        clique_ids = chunk.groupby(["anchor", "tag"]).ngroup().to_numpy()
        node_codes = pd.factorize(chunk["node"])[0]
        routes = chunk["route"].to_numpy()
        prev_routes = None
        while not np.array_equal(routes, prev_routes):
            via_clique = _min_per_group(routes, clique_ids) + _ONE_HOP
            routes, prev_routes = (
                _min_per_group(np.minimum(routes, via_clique), node_codes),
                routes,
            )
        return chunk.assign(route=routes)

    return _map_chunks(
        members.repartition(*whole).sortWithinPartitions(*whole), relax_chunk, whole
    )


def _map_chunks(
    table: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], whole: Sequence[str]
) -> DataFrame:
    """Apply ``func`` to each partition in chunks, never splitting a run of equal ``whole`` keys."""
    rows_per_chunk, keys = ROWS_PER_CHUNK, list(whole)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_chunk:
                chunk = pd.concat(buffer, ignore_index=True)
                in_last_group = (chunk[keys] == chunk[keys].iloc[-1]).all(
                    axis=1
                ) & bool(keys)
                buffer = [chunk[in_last_group]]
                yield func(chunk[~in_last_group])
        if buffer:
            yield func(pd.concat(buffer))

    return table.mapInPandas(process_partition, table.schema)


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(group_ids), _NO_ROUTE)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether no node has multiple parents or is both a child and a parent."""
    occurrences = pointers.select("node").union(pointers.select("component").distinct())
    return occurrences.groupBy("node").count().where(col("count") > 1).isEmpty()


def _merge_in_chunks(pointers: DataFrame, whole: Sequence[str] = ()) -> DataFrame:
    return _map_chunks(pointers, _point_to_component_min, whole)


def _point_to_component_min(pointers: pd.DataFrame) -> pd.DataFrame:
    """Point each node to the smallest node of its connected component within the chunk."""
    codes, nodes = pd.factorize(pointers.to_numpy().ravel(), sort=True)
    node_indices = np.arange(len(nodes))
    roots = union_sets(node_indices.copy(), codes[0::2], codes[1::2])
    return pd.DataFrame({"node": nodes, "component": nodes[roots]})[
        roots != node_indices
    ]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges from ``left`` to ``right`` and return the updated roots.

    ``roots`` maps each node to the smallest node in its set. It may be mutated, so do not reuse it.
    """
    left, right = roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
