"""Connected components: in-memory union-find for small graphs, and Spark for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.sources.workspace import checkpoint


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union node pairs. `roots` and the result map each node to the smallest in its component."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given integer edges (left, right), map each node to `root`, the smallest in its component.

    Root nodes have no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until all components are stars. The edge count never grows, even long chains converge in few
    iterations, and no step collects all of a node's neighbours in one task.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "root"
    )
    edges = checkpoint(pairs.select(*endpoints).filter("node != root").distinct())
    while True:
        symmetric_edges = edges.toDF("node", "other").union(
            edges.select("root", "node")
        )
        neighbourhoods = checkpoint(
            symmetric_edges.groupBy("node").agg(
                least(F.min("other"), "node").alias("root"),
                (count("*") > 1).alias("branches"),
            )
        )
        if neighbourhoods.filter("branches AND root < node").isEmpty():
            return edges
        # Large-star step: connect each node's larger neighbours to its neighbourhood's minimum.
        relinked = salted_lookup_join(
            edges.toDF("other", "node"), neighbourhoods, "node"
        )
        edges = _small_star(
            checkpoint(relinked.select("other", "root").toDF("node", "other"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    Each edge must point from the larger `node` to the smaller `other`.
    """
    min_neighbours = checkpoint(edges.groupBy("node").agg(F.min("other").alias("root")))
    relinked = (
        salted_lookup_join(edges, min_neighbours, "node")
        .filter("other != root")
        .select("other", "root")
    )
    return checkpoint(min_neighbours.union(relinked).distinct())
