"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators import joins
from kith.operators.joins import join_skewed
from kith.session import checkpoint_root


def _stars(edges: DataFrame, count: int) -> DataFrame:
    """Link every node's larger neighbours to its least neighbour, itself included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = join_skewed(both, least, "a", 2 * count)
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(edges: DataFrame, count: int) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = join_skewed(edges, least, "a", count).where("b > least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the least node reachable from it, for every linked node.

    ``edges`` has two columns of one orderable type. Loops, repeats and null ends are ignored, so a
    node with nothing but a loop has no row. The number of steps grows with the logarithm of the
    largest component. Each step writes the edges to the checkpoint folder, which cuts the lineage. The edges
    of a node with very many stay where they are: only its least neighbour is sent to them.
    """
    checkpoint_root(edges.sparkSession)
    first, second = edges.columns
    edges = edges.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).where(f"`{first}` is not null and `{second}` is not null").where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")).first()
        if now == before or not now.n:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        stars = _stars(edges, now.n)
        if now.n > joins.LEAST_HEAVY:  # the skewed join reads its rows several times
            stars = stars.distinct().checkpoint()
        edges = _small_stars(stars, now.n).checkpoint()
