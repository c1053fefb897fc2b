"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Every round ties each node's larger neighbours to its smallest one, then does the
    same for its smaller neighbours, until each component is a star around its root.
    The number of rounds grows with the logarithm of the largest component, and no
    node's neighbours are gathered in one place.
    """
    links, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = links.union(links.select("b", "a"))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = large.where("a <> b").distinct()
        star = _least_neighbour(down)
        small = star.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(star.select("a", F.col("least").alias("b")).union(small).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now
