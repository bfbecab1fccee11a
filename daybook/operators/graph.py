"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from daybook.operators.joins import join_lookup
from daybook.workspace import materialize_reduced


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with its ``component``.

    Each iteration merges every node into its lowest-hash neighbour. This shrinks every component
    by a constant factor on average, so even a long chain takes O(log n) iterations, each on a
    smaller graph. Nodes that have only self-loops are excluded.
    """
    edges = _normalize_edges(edge_list)
    contractions = []
    while not edges.isEmpty():
        node_mapping = _merge_into_neighbours(edges, seed=len(contractions))
        contractions.append(node_mapping)
        for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
            endpoint_mapping = node_mapping.toDF(endpoint, f"{endpoint}_component")
            edges = join_lookup(
                edges, endpoint_mapping, endpoint, "inner", spread_by=other_endpoint
            )
        edges = _normalize_edges(edges.select("low_component", "high_component"))
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for node_mapping in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = join_lookup(node_mapping, final_labels, "component", spread_by="node")
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    canonical_edges = edges.filter(src != dst).select(
        least(src, dst), greatest(src, dst)
    )
    return materialize_reduced(canonical_edges.toDF("low", "high").distinct(), "edges")


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour (itself included), then pointer-jump once."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("low", "high")
    ]
    parents = (
        edges.select(explode(array("low", "high")), least(*ranked_endpoints))
        .toDF("node", "choice")
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("choice"))
    )
    parents = materialize_reduced(parents, "choices")
    node_mapping = join_lookup(
        parents, parents.toDF("choice", "component"), "choice", spread_by="node"
    )
    return materialize_reduced(node_mapping.select("node", "component"), "merged")
