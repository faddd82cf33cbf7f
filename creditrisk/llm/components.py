"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditrisk.operators.joins import split_join
from creditrisk.session import checkpoint_root


def connected_components(edges: DataFrame, u: str, v: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach: columns ``node``, ``label``.

    Alternating star contraction: each round hangs the larger neighbours of a node, then its
    smaller ones, under the smallest of them, until every component is one star. The number
    of rounds grows with the logarithm of the longest chain. Minima are pre-aggregated and those
    of nodes with very many neighbours are broadcast, so a star's centre is no hot group. Each
    round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    # Each edge points from its larger end to its smaller one.
    stars = edges.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = split_join(both.where("b > a"), lowest, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = split_join(large, lowest, ["a"]).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = small.select("e.*").where("a > b").distinct().checkpoint()
        before, state = state, stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(stars.select("b", "b").distinct())
