"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and a
path of any length converges in a logarithmic number of steps. Each Arrow batch of edges is first contracted
to stars locally, like a map-side combine, which reduces the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    struct,
    when,
)

from millwatch.operators.skew import salted_join
from millwatch.session import configure_worker_imports, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to. Root nodes are omitted.

    ``edges`` must have two columns. Edges are undirected and may contain duplicates.
    """
    star_edges = materialize(
        _contract_edges_per_batch(edges.toDF("high", "low")).distinct()
    )
    while not _has_converged(star_edges):
        star_edges = materialize(_small_star(materialize(_large_star(star_edges))))
    return star_edges.toDF("node", "component")


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` into the union-find array ``roots`` and return the smallest connected index for each index."""
    edges = roots[edges]
    while (edges[:, 0] != edges[:, 1]).any():
        roots = roots.copy()
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    def contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, endpoint_indices = np.unique(batch.to_numpy(), return_inverse=True)
            roots = union_roots(np.arange(len(nodes)), endpoint_indices.reshape(-1, 2))
            yield pd.DataFrame({"high": nodes, "low": nodes[roots]})[
                nodes != nodes[roots]
            ]

    configure_worker_imports(edges.sparkSession)
    return edges.hint("rebalance").mapInPandas(contract_to_stars, edges.schema)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = [
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*pairs)))


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum of each edge's ``endpoint`` node and that node's neighbours.

    The join is salted because a single high-degree node may account for most of the edges.
    """
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    )
    return salted_join(edges, min_neighbours, [endpoint]).withColumn(
        "least", coalesce("least", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: a node with a smaller neighbour has no other neighbour."""
    not_converged = (bool_or(col("other") < col("node")) & (count("*") > 1)).alias(
        "unsettled"
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .where("unsettled")
        .isEmpty()
    )
