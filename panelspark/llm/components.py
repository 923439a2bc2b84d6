"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` reaches over the links (``a``, ``b``), as ``component``.

    Every round points the larger neighbours of each id at its smallest one, then
    does the same with its smaller neighbours. The graph shrinks to one star per
    component in a logarithmic number of rounds. Ids that are linked with nothing
    but themselves are left out.
    """
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    hubs = stars.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(hubs)
