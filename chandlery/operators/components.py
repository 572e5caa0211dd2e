"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step
increases the edge count, and long chains converge in a number of iterations logarithmic in their length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.joins import join_salted
from chandlery.session import materialize


def component_roots(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each `node` to `root`, the smallest node in its connected component.

    Roots, including isolated nodes, get no row. `materialize_fn` ensures each iteration is computed only once.
    """
    directed_edges = materialize_fn(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_fn(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.where(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = join_salted(
        edges.withColumnRenamed("root", "via"),
        min_neighbours,
        ["via"],
        "node",
        how="left",
    )
    return joined.select("node", F.coalesce("least", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_salted(edges, min_neighbours, ["node"], "root")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
