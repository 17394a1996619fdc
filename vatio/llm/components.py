"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vatio.llm import blocks


def components(edges: DataFrame, scratch: blocks.Scratch) -> DataFrame:
    """For every node of ``edges`` (a long, b long): node and component, its smallest reachable node.

    The result is read from a table of ``scratch``.

    Alternating stars: every node links its larger neighbours, then its smaller ones, to the smallest node
    it knows. The rounds grow with the logarithm of the longest path, and each works on edges alone, so a
    node with very many neighbours is only a key that joins can split.
    """
    stars = scratch.table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = _mark(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = scratch.table(small.select("e.*").where("a <> b").distinct(), "edges")
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Differs, but for a freak of hashing, when the edges do."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a") % 1000003)).first())
