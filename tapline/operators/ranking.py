"""Numbering rows within groups without gathering a group in one task.

A window ``row_number().over(partitionBy(g).orderBy(k))`` sends every row
of a group to one task, which breaks down when one group holds a large
share of the data.  :func:`number_within` gives the same numbers with a
global sort instead: range partitioning samples the key distribution, so a
huge group is cut across many partitions, and each row's number is its
position inside its partition plus the rows of its group in earlier
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.session import ensure_checkpoint_dir


def number_within(df: DataFrame, group: list[str], order: list[Column],
                  out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... to the rows of each ``group`` in ``order``.

    ``order`` must be unique within a group (add a tie-breaker); then the
    numbers equal ``row_number()`` and ``dense_rank()`` over the same
    window.  The sorted rows are checkpointed to the shared checkpoint
    folder, so the per-partition counts and the rows they are joined back
    to come from one partitioning even if an executor is lost.  The count
    table has at most one row per (partition, group) pair; a group spans at
    most ``partitions`` rows of it, so the offset window stays small.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    placed = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (placed.groupBy("_pid", *group)
              .agg(F.min("_mid").alias("_base"), F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_base",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    o = offsets.select(*[F.col(c).alias("_o" + c) for c in offsets.columns])
    cond = [F.col("_pid") == F.col("_o_pid")] + [
        F.col(g).eqNullSafe(F.col("_o" + g)) for g in group]
    joined = placed.join(o, cond, "inner")
    number = (F.col("_o_off") + F.col("_mid") - F.col("_o_base") + 1).cast("long")
    return joined.select(*df.columns, number.alias(out))
