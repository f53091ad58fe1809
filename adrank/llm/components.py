"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes. The first links every larger
neighbour of a node to the smallest neighbour, the second does the same with
the smaller ones. Components shrink to stars around their smallest node in a
number of rounds that grows with the logarithm of their size. Each round is
written to the shared checkpoint folder, so a lost executor costs at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``, both long).

    A component is named after its smallest node. Loops and repeated edges do
    no harm; nodes without an edge to another node are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = links.checkpoint(), None
    for _ in range(rounds):
        # Every node's larger neighbours go to its smallest neighbour or itself.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Every node and its smaller neighbours go to the smallest of them.
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
        now = links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
