"""Hard negatives by exact searches for inner products in cover trees.

Rows are dealt to cells around a few pivots, and large cells to slices of
bounded size.  Each slice becomes one cover tree: every node covers its rows
within a radius, which about halves from level to level.  A further component
gives all rows of a slice the same norm M, so that for a query q and a row x

    distance(q, x)^2 = |q|^2 + M^2 - 2 <q, x>

and a node's radius bounds the inner products of its rows from both sides.
A query visits only cells, and in them only nodes, that can hold a score in
one of its windows, from the highest bound down.
"""

from __future__ import annotations

import heapq
import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.batches import stored
from tapline.llm.vectors import finite

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 256         # rows that the cells are drawn around; a bounded sample
SLICE_ROWS = 8192
LEAF_ROWS = 512
CHILDREN = 32
SLACK = 1e-9         # rounding of bounds, relative to the squared norms
LEAST, MOST = -(2 ** 62), 2 ** 62


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    return np.array(column.flatten()).reshape(len(column), -1)


# -- one tree -------------------------------------------------------------

def split(points: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The child of each point: centres are taken until all points lie within half the radius of one."""
    half, group, apart = apart.max() / 2, np.zeros(len(points), int), apart.copy()
    for child in range(1, CHILDREN):
        far = apart.argmax()
        if apart[far] <= half:
            break
        there = np.linalg.norm(points - points[far], axis=1)
        near = there < apart
        group[near], apart[near] = child, there[near]
    return group


def build(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> dict:
    """A cover tree as arrays; the rows are reordered so that each leaf is one stretch of them."""
    norms = (rows ** 2).sum(1)
    points = np.column_stack([rows, np.sqrt(np.maximum(norms.max() - norms, 0))])
    centres, radii, spans, order = [], [], [], []
    todo, at = [(np.arange(len(rows)), 0)], 0
    while at < len(todo):
        members, centre = todo[at]
        at += 1
        apart = np.linalg.norm(points[members] - points[centre], axis=1)
        centres.append(centre)
        radii.append(apart.max())
        if len(members) <= LEAF_ROWS or apart.max() == 0:
            spans.append((-1, sum(map(len, order)), len(members)))
            order.append(members)
            continue
        group = split(points[members], apart)
        first = len(todo)
        for child in np.unique(group):
            some = members[group == child]
            middle = points[some].mean(0)
            todo.append((some, some[np.linalg.norm(points[some] - middle, axis=1).argmin()]))
        spans.append((first, 0, len(todo) - first))
    order = np.concatenate(order)
    return {"ids": ids[order], "labels": labels[order], "rows": rows[order], "norm": norms.max(),
            "centres": rows[centres], "radii": np.array(radii), "spans": spans}


def descend(tree: dict, own: int, label: int, q: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
            same: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window of scores the ids and scores of its ``k`` best rows, of the same label or of others."""
    square = q @ q + tree["norm"]
    apart = np.sqrt(np.maximum(square - 2 * (tree["centres"] @ q), 0))
    slack = SLACK * square + SLACK
    upper = (square - np.maximum(apart - tree["radii"], 0) ** 2) / 2 + slack
    lower = (square - (apart + tree["radii"]) ** 2) / 2 - slack
    least = low.astype(float)  # rises to the k-th best score of a window
    found = [(tree["ids"][:0], np.zeros(0))] * len(low)
    heap = [(-upper[0], 0)]
    while heap:
        bound, node = heapq.heappop(heap)
        if -bound < least.min():
            break
        if not ((-bound >= least) & (lower[node] <= high)).any():
            continue
        child, start, n = tree["spans"][node]
        if child >= 0:
            for c in range(child, child + n):
                if ((upper[c] >= least) & (lower[c] <= high)).any():
                    heapq.heappush(heap, (-upper[c], c))
            continue
        part = slice(start, start + n)
        scores, ids = tree["rows"][part] @ q, tree["ids"][part]
        fits = ((tree["labels"][part] == label) == same) & (ids != own) & (scores >= least.min())
        scores, ids = scores[fits], ids[fits]
        for w in range(len(low)):
            good = (scores >= least[w]) & (scores <= high[w])
            if good.any():
                all_ids = np.concatenate([found[w][0], ids[good]])
                all_scores = np.concatenate([found[w][1], scores[good]])
                first = np.lexsort((all_ids, -all_scores))[:k]
                found[w] = all_ids[first], all_scores[first]
                if len(first) == k:
                    least[w] = max(least[w], found[w][1][-1])
    return ((w, *f) for w, f in enumerate(found) if len(f[0]))


# -- all rows -------------------------------------------------------------

class Forest:
    """Cover trees over all rows of a table with ``id``, ``label`` and ``v``, stored once."""

    def __init__(self, rows: DataFrame):
        some = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()
        self.pivots: dict[int, np.ndarray] = {}
        for (v,) in some:
            known = self.pivots.get(len(v), np.zeros((1, len(v))))  # the origin serves lengths without a pivot
            self.pivots[len(v)] = np.vstack([known, v])
        pivots = self.pivots

        def nearest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for dim, rows_of in part.groupby(part["v"].map(len)):
                    v, around = np.stack(rows_of["v"]), pivots.get(dim, np.zeros((1, dim)))
                    cell = ((around ** 2).sum(1) - 2 * v @ around.T).argmin(1)
                    yield rows_of.assign(dim=dim, cell=cell, apart=np.linalg.norm(v - around[cell], axis=1))

        placed = rows.select("id", "label", "v").mapInPandas(
            nearest, "id long, label long, v array<double>, dim int, cell int, apart double")
        placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "vectors")
        key = ["dim", "cell"]
        #: (dim, cell, slices, radius): at most one more than pivots for each vector length.
        self.cells = (placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"),
                                               F.max("apart").alias("radius")))
        part = F.pmod(F.xxhash64("place"), "slices").cast("int")
        dealt = placed.join(F.broadcast(self.cells), key).withColumn("slice", part)

        def plant(some: pd.DataFrame) -> pd.DataFrame:
            tree = build(some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["v"]))
            return some[["dim", "cell", "slice"]].head(1).assign(tree=pickle.dumps(tree))

        self.trees = stored(dealt.groupBy(*key, "slice").applyInPandas(
            plant, "dim int, cell int, slice int, tree binary"), "vectors")
        self.cells = self.cells.collect()

    def search(self, asked: DataFrame, k: int, same: bool, home: bool = False) -> DataFrame:
        """``id``, ``window``, ``found_id`` and ``score`` of the ``k`` best rows in each window of each query.

        ``asked`` has ``id``, ``label``, ``v`` and the arrays ``low`` and
        ``high``, whole numbers that a score must lie between.  With ``home``
        a query visits its own cell only.
        """
        pivots, cells = self.pivots, {}
        for dim, cell, slices, radius in self.cells:
            around = pivots.get(dim, np.zeros((1, dim)))
            cells.setdefault(dim, []).append((cell, slices, radius, around[cell]))

        def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                visits = []
                for v, low, high in zip(part["v"], part["low"], part["high"]):
                    names, slices, radii, around = map(np.array, zip(*cells[len(v)]))
                    if home:
                        open_cells = [((around - v) ** 2).sum(1).argmin()]
                    else:
                        at, reach = around @ v, np.linalg.norm(v) * radii
                        reach = reach + SLACK * (1 + np.abs(at) + reach)
                        open_cells = np.flatnonzero((((at + reach)[:, None] >= low) & ((at - reach)[:, None] <= high)).any(1))
                    visits.append([{"cell": int(names[c]), "slice": s} for c in open_cells for s in range(slices[c])])
                yield part.assign(visits=visits)

        request = "id long, label long, v array<double>, low array<long>, high array<long>"
        routed = asked.select("id", "label", "v", "low", "high").mapInPandas(
            route, f"{request}, visits array<struct<cell:int,slice:int>>")
        sent = routed.withColumn("visit", F.explode("visits")).select(
            F.size("v").alias("dim"), "visit.*", "id", "label", "v", "low", "high")
        both = self.trees.unionByName(sent, allowMissingColumns=True)
        # A tree comes before the queries that visit it, which are then taken one batch after another.
        keys = ["dim", "cell", "slice"]
        met = both.repartition(*keys).sortWithinPartitions(*keys, F.col("tree").isNull())

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = None
            for b in batches:
                out = []
                for i in range(b.num_rows):
                    if b["tree"][i].is_valid:
                        tree = pickle.loads(b["tree"][i].as_py())
                        continue
                    own, q = b["id"][i].as_py(), np.array(b["v"][i].as_py())
                    low, high = (np.array(b[c][i].as_py()) for c in ("low", "high"))
                    for w, ids, scores in descend(tree, own, b["label"][i].as_py(), q, low, high, k, same):
                        out += [(own, w, x, int(s)) for x, s in zip(ids.tolist(), scores.tolist())]
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["id", "window", "found_id", "score"])

        found = met.select("tree", "id", "label", "v", "low", "high").mapInArrow(
            visit, "id long, window int, found_id long, score long")
        rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels below it.

    Components are scaled and rounded down to whole numbers; scores are inner
    products, exact below 2^53, and ties go to the smaller id.  A negative
    scores ``least`` to ``most`` percent of the positive.  Rows without a
    label, and vectors that are null, empty or hold a null or non-finite
    component, take no part; vectors of different lengths are not compared.
    An anchor row that is repeated is asked once.  Empty tables give no rows.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = rows.where(finite(F.col(vector_col)) & F.col(label_col).isNotNull())
    vectors = stored(usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                   whole.alias("v"), is_anchor.alias("asked")), "vectors")
    forest = Forest(vectors)
    anchors = vectors.where("asked").dropDuplicates(["id"]).select("id", "label", "v")

    def window(low: Column, high: Column) -> list[Column]:
        return [F.array(low.cast("long")).alias("low"), F.array(high.cast("long")).alias("high")]

    # The best rows of an anchor's own cell tell how good the rows of other cells must be.
    near = forest.search(anchors.select("*", *window(F.lit(LEAST), F.lit(MOST))), positives, True, home=True)
    at_least = near.where(F.col("rank") == positives).select("id", F.col("score").alias("bar"))
    best = stored(forest.search(anchors.join(at_least, "id", "left").select(
        "id", "label", "v", *window(F.coalesce("bar", F.lit(LEAST)), F.lit(MOST))), positives, True), "vectors")
    # Whole numbers n with least * p <= 100 * n <= most * p.
    low = F.expr(f"-floor(-cast(score as decimal(38,0)) * {least} / 100)").cast("long")
    high = F.expr(f"floor(cast(score as decimal(38,0)) * {most} / 100)").cast("long")
    windows = best.where(low <= high).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                             low.alias("low"), high.alias("high")))).alias("w"))
    asked = anchors.join(windows, "id").select("id", "label", "v", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = forest.search(asked, negatives, False).join(windows, "id")
    of = F.get("w", F.col("window"))
    return found.select(F.col("id").alias("anchor_id"), of["positive_id"].alias("positive_id"), "rank",
                        F.col("found_id").alias("negative_id"), of["positive_score"].alias("positive_score"),
                        F.col("score").alias("negative_score"))
