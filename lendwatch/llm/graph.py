"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(node, class) of every linked node, class being the smallest name in its component.

    ``links`` has columns a and b. Alternates the large-star and small-star steps: each node's
    larger (then smaller) neighbours are tied to its smallest one, until only stars are left. The number
    of rounds grows with the logarithm of the longest chain; each round is a table of its own.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct()
        after = written(small, "links")
        # Done when the links stay the same: every node then points at its component's smallest name.
        state = after.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return after.select(F.col("u").alias("node"), F.col("v").alias("class"))
        edges, seen = after, state
