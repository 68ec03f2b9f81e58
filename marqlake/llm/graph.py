"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node that has an edge: (node, component).

    Edges (a, b) are long pairs in any direction.  Nodes hand their neighbours on
    to the smallest one, first to greater neighbours and then to smaller ones,
    until every component is a star around its smallest node.  Each round is a
    table in ``folder``, so a lost executor costs one round at most."""
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, rounds = None, 0
    while True:
        path = f"{folder}/{rounds}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or not state[0]:
            break
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("u"), F.least("a", "low").alias("low"))
        edges = both.join(lowest, both.a == lowest.u).where("b > u").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        passed = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = passed.union(lowest).distinct()
        rounds += 1
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
