"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.staging import materialize, remove_stages


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is its component's smallest node.

    Alternating star contraction: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node among them, until nothing
    changes. The number of steps grows with the logarithm of the longest chain,
    the links never outnumber those at the start, and each step is written to
    the shared scratch folder, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    made: list[str] = []
    edges = materialize(_tidy(links), "links", made)
    before = None
    while (now := _state(edges)) != before:
        older, before = made[:], now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_tidy(_small_star(_large_star(both))), "links", made)
        remove_stages(spark, older)
        made[:] = made[-1:] if made[-1:] != older[-1:] else []
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")))
            .groupBy("node").agg(F.min("root").alias("root")))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links of a node to itself."""
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where(F.col("a") < F.col("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _large_star(both: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("m").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a"))
    least = down.groupBy("b").agg(F.min("a").alias("m"))
    return (down.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
            .unionByName(least.select(F.col("m").alias("a"), "b")))
