"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to the smallest one it knows,
    then itself and its smaller neighbours. This ends in stars after a number of rounds in the order of the logarithm of
    the longest path. Neighbours are never gathered: the smallest is an aggregate that is joined back. Every round is
    written to the checkpoint folder, so a lost executor costs one round.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.filter("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
