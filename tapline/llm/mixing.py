"""Mixing sources to target weights by repeating documents at random.

Every source gets a repetition rate: its target share of the mix over its
share of the corpus.  A document is repeated a Poisson number of times with
that mean, found by inverting the distribution at a hash of the document, so
a rerun makes the same mix, and no document depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*parts: Column) -> Column:
    """A hash of some values as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... far beyond the mean, of a Poisson distribution."""
    def add(done: Column, k: Column) -> Column:
        log = done["log"] + F.when(k > 0, F.log(rate) - F.log(k.cast("double"))).otherwise(F.lit(0.0))
        total = done["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(done["steps"], F.array(total)).alias("steps"))

    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), most), start, add, lambda done: done["steps"])
                  ).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, epochs: float = 1.0,
        seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus in random order: all columns, and ``copy`` from 1 for each repetition.

    ``weights`` are target shares of the characters by source, in any unit;
    sources that they leave out get none.  Without them a source's share is
    its size to the power ``flatten``, which lifts small sources.  The mix
    has about ``epochs`` times the characters of the corpus.

    A null source is a source of its own.  Sources without a character keep
    rate ``epochs``.  Repeated rows are repeated alike; an empty table gives
    no rows.  A column named ``copy`` is replaced.
    """
    size = F.coalesce(F.length(text_col), F.lit(0)).cast("double")
    sizes = docs.groupBy(F.col(source_col).alias("name")).agg(F.sum(size).alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(flatten))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        target = F.coalesce(F.create_map(*pairs)[F.col("name")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("target").alias("target")).first()
    scale = epochs * (total["size"] or 0.0) / (total["target"] or 1.0)
    rate = F.when(F.col("size") > 0, F.lit(scale) * F.col("target") / F.col("size")).otherwise(F.lit(float(epochs)))
    rates = sizes.select("name", poisson_steps(rate).alias("steps"))

    at = uniform(F.lit(seed), F.col(f"doc.{id_col}"))
    copies = F.size(F.filter("steps", lambda p: p <= F.col("at")))
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = (rows.join(rates, F.col(f"doc.{source_col}").eqNullSafe(F.col("name"))).withColumn("at", at)
             .withColumn("copies", copies).where(F.col("copies") > 0)
             .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col(f"doc.{id_col}"), F.col("copy"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"]
    return drawn.withColumn("at", order).repartition("at").sortWithinPartitions("at").select(*kept, "copy")
