"""Connected components of a graph given by its links, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node but the smallest of each component.

    ``links`` has two columns of one orderable type.  Each round hangs the
    neighbours of every node on the smallest of them, first the larger
    neighbours, then the smaller ones, until all hang on their root.  The
    number of links never grows, rounds grow with the logarithm of the
    longest path, and each round's links are stored.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return now
        before = state
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        up = both.join(least, "node").where(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where(F.col("root") != F.col("least")).select("root", "least")
        now = stored(down.union(least).toDF("node", "root").distinct(), "components")
