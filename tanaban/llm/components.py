"""Connected components of a graph held as a table of links.

Each round points every node at the smallest node among its neighbours (first from the
larger to the smallest, then from the smallest outwards), until only stars are left, whose
centres are the components' smallest nodes. The number of links never grows. Each round
writes its links as a work table, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanaban.storage import stage


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(`node`, `root`) for each node of the links `a`, `b` (bigint) but the roots themselves."""
    links = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        # the sum of hashes tells whether any link has changed
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both).withColumn("m", F.least("a", "m"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _smallest(outward)
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = stage(inward.where("a != b").distinct(), "links")
