"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.session import read_back, run_dir


def _to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _stored(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The edges as written to ``path``, with a digest of their set."""
    edges.write.parquet(path)
    edges = read_back(edges.sparkSession, path, edges)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for each node of ``links`` (a, b: long).

    Nodes are hung under the smallest of their neighbours, in turn with
    larger and with smaller ones, until every node points at its component's
    smallest. That takes about as many steps as the logarithm of the longest
    path. Neighbours are never gathered: each step is an aggregate and a join
    that Spark can split for a node with very many links. Each step is
    written to the shared folder, so lost executors cost one step at most.
    Links with a null end or from a node to itself are left out.
    """
    folder = run_dir(links.sparkSession, "components")
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = _stored(ordered, f"{folder}/0")
    for step in range(1, 1000):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _to_least(both.where("b > a"), least).union(
            least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _to_least(larger, below).union(below.select("a", F.col("least").alias("b"))).distinct()
        edges, now = _stored(smaller, f"{folder}/{step}")
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
