"""Connected components of a table of links, by alternating star contractions.

Each round links every node to the smallest node it knows, once over its larger and once
over its smaller neighbours. A node with very many links costs a partial minimum and a
join, both of which Spark can split; the number of rounds grows with the logarithm of the
longest chain. Rounds are cut off from each other by reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    met = links.join(least, "a")
    return (
        met.where("b <> least")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (its component's smallest node) for each node of ``links(a, b)``.

    The order within a link, repeated links and loops don't matter. Nodes without a link
    to another node have no row.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        # Stars that no longer change have each node linked to its component's smallest node.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
