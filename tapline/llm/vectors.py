"""Searching all vectors for a stated set of queries, in blocks of bounded size.

Rows are dealt to slices and queries to blocks by hashes of their ids, so no
group depends on how the data lies.  Every block meets every slice once, in
one task that returns at most ``k`` rows per query; the best of these are
the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1024
ROWS_PER_SLICE = 8192
#: Takes vectors and ids of the rows and of the queries; yields (query's position, ids, scores).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], "Iterator[tuple[int, np.ndarray, np.ndarray]]"]


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def search(rows: DataFrame, is_query: Column, find: Search, k: int, score_type: str, best_first: Callable,
           id_col: str, vector_col: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows of each query.

    Only vectors of equal length are compared.  Rows that repeat a query's
    id and vector are one query.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.size(vector_col).alias("dim"), is_query.alias("asked"))
    asked = vectors.where("asked").withColumn("query", F.xxhash64("id", "v")).dropDuplicates(["query"])
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    parts = max(1, -(-vectors.count() // ROWS_PER_SLICE))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select("query", "id", "v", "dim", F.pmod("query", F.lit(blocks)).cast("int").alias("block"),
                        each(parts).alias("slice"))
    # Both sides have columns of their own: Spark mixes up cogrouped sides that share some.
    right = vectors.select(F.col("id").alias("row_id"), F.col("v").alias("row_v"), "dim", each(blocks).alias("block"),
                           F.pmod(F.xxhash64(F.lit("slice"), "id"), F.lit(parts)).cast("int").alias("slice"))
    keys = ["dim", "block", "slice"]

    def meet(queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(some):
            ids, asked_ids = some["row_id"].to_numpy(), queries["id"].to_numpy()
            found = find(np.stack(some["row_v"]), ids, np.stack(queries["v"]), asked_ids)
            out = [pd.DataFrame({"query": queries["query"].iat[q], "query_id": asked_ids[q], "vec_id": i, "score": s})
                   for q, i, s in found if len(i)]
        return pd.concat(out) if out else pd.DataFrame(columns=["query", "query_id", "vec_id", "score"])

    id_type = rows.schema[id_col].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        meet, f"query long, query_id {id_type}, vec_id {id_type}, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(best_first("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` lowest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))[:k]]
    return np.lexsort((ids, scores))[:k]
