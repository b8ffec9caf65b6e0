"""Connected components of a link table, by alternating star contractions.

Each step lets every node's larger neighbours, then its smaller ones, point at
the smallest node in reach, until all nodes of a component point at its
smallest member.  The number of steps grows with the logarithm of the longest
path.  Links are never gathered in one place; every step ends in a table in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Small stars look at smaller neighbours only, so each link is seen from its larger end.
    seen = both if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = seen.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Nodes without a link are not returned.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    previous = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "stars")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
