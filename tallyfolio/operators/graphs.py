"""Distributed connected components, implemented with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyfolio.storage.scratch import materialize

# Passes that share a hash seed. Reusing a node ordering fully contracts stars and other compact components.
_PASSES_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that the edges (node, other) connect to another node.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). In each pass, every node merges into the neighbour with the smallest hash, itself included. The graph
    shrinks by a constant fraction with each new hash seed, so even a long chain takes a logarithmic number of passes.
    Each label is a node of its component. Edges with a null endpoint are ignored.
    """
    node, other = col("node"), col("other")
    edges = materialize(edges.select(node, other).filter(node != other), "edges")
    contractions = []
    while edge_count := edges.count():
        seed = lit(len(contractions) // _PASSES_PER_ORDERING)
        symmetric_edges = edges.union(edges.select(other, node))
        candidates = [
            struct(xxhash64(seed, endpoint).alias("hash"), endpoint.alias("node"))
            for endpoint in (node, other)
        ]
        representatives = symmetric_edges.groupBy(node).agg(
            F.min(least(*candidates))["node"].alias("component")
        )
        representatives = materialize(representatives, "merges", about=2 * edge_count)
        contractions.append(representatives)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", representatives), "other", representatives
        ).filter(node != other)
        edges = edges.select(
            least(node, other).alias("node"), greatest(node, other).alias("other")
        )
        edges = materialize(edges.distinct(), "edges", about=edge_count)
    labels = (
        contractions.pop()
        if contractions
        else edges.withColumnRenamed("other", "component")
    )
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "component", labels)
    return labels


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("label")
    )
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )
