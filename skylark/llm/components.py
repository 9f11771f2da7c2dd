"""Connected components of large sparse graphs by alternating star contraction.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): every node's neighbours are
linked to its smallest neighbour, first the larger ones, then the smaller ones, until each
component is a star around its smallest node.  Links stay distributed all the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.session import saved as stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``."""
    found = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := _state(found)):
        # Large star: link the larger neighbours of each node to the smallest one or to itself.
        both = found.unionAll(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: link each node and its smaller neighbours to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        found = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    centres = found.select(F.col("b").alias("node")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        centres.select("node", F.col("node").alias("component"))
    )
