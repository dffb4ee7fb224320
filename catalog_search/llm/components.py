"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.sources.tables import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest one: the larger neighbours, or the others."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(least, "a")
    links = linked.where("b > a") if large else linked.where("b != m").select("m", "b").union(
        linked.select("m", F.col("a").alias("b")))
    return links.select(F.greatest("m", "b").alias("a"), F.least("m", "b").alias("b")).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``edges`` (bigint columns a, b).

    Alternating stars shrink every component to a star around its smallest
    node in a number of steps that grows with the logarithm of its size.  Edges
    are never more than at the start.  Self-links and nulls are ignored; a node
    with no other link is left out.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = materialize(_star(_star(edges, large=True), large=False))
    return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
