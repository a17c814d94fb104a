"""Near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint is mapped to the number of ones in each of its two-bit
segments.  Between two such vectors the Manhattan distance is at most the
number of differing bits, so fingerprints within ``bits`` of each other lie
within that range in the embedding too.  The segments are dealt to
``bits + 3`` groups; a pair in range differs in at most ``bits`` of them and
so shares a grid cell of some three groups.  Fingerprints meet in those
cells, are compared by Manhattan distance, and then exactly.

Equal fingerprints are one node, however many documents have it, and a cell
yields a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices, stored, utf8
from tapline.llm.components import components

LOW_BITS = 0x5555555555555555
#: Cells up to this size are compared pair by pair in one sweep over the batch.
SMALL_CELL = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """Majority bits of the shingles' XXH64 (seed 42), as a signed 64-bit value."""
    from xxhash import xxh64_intdigest as h

    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    cuts = list(zip(starts[:len(last)].tolist(), last.tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(cuts), SHINGLES_AT_ONCE):
        some = cuts[at:at + SHINGLES_AT_ONCE]
        hashes = np.fromiter((h(line[a:b], 42) for a, b in some), "<u8", len(some))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(cuts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t, words) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def embedded(x):
    """Each two-bit segment as its count of ones in unary: 00, 01 or 11.

    Works on Spark columns and on numpy arrays.  Differing bits of two such
    values are the Manhattan distance of the count vectors.
    """
    if isinstance(x, Column):
        low, high = x.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW_BITS))
        return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    one = np.uint64(1)
    low, high = x & np.uint64(LOW_BITS), (x >> one) & np.uint64(LOW_BITS)
    return low | high | ((low & high) << one)


def cell_masks(bits: int) -> list[int]:
    """For every three of the groups of segments, the mask of their bits."""
    groups = [sum(3 << 2 * s for s in range(g, 32, bits + 3)) for g in range(bits + 3)]
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the near fingerprints of one large cell, without all pairs.

    Whatever is reached leaves the search, so in a group of near copies few
    comparisons remain after the first.
    """
    left, links = np.sort(prints), []
    near = embedded(left)
    while len(left):
        root, todo = left[0], [left[0]]
        left, near = left[1:], near[1:]
        while todo and len(left):
            x = np.array([todo.pop()], np.uint64)
            hit = np.flatnonzero(np.bitwise_count(near ^ embedded(x)) <= bits)
            hit = hit[np.bitwise_count(left[hit] ^ x) <= bits]
            if len(hit):
                links.append((np.full(len(hit), root), left[hit]))
                todo += left[hit].tolist()
                left, near = np.delete(left, hit), np.delete(near, hit)
    return links


def link_cells(cells: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within cells; rows of a cell stand together."""
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    size = np.diff(np.r_[first, len(cells)])
    links = []
    for at, n in zip(first[size > SMALL_CELL], size[size > SMALL_CELL]):
        links += forest(prints[at:at + n], bits)
    keep = np.repeat((size > 1) & (size <= SMALL_CELL), size)
    cells, prints = cells[keep], prints[keep]
    near = embedded(prints)
    for lag in range(1, SMALL_CELL):
        a = np.flatnonzero(cells[lag:] == cells[:-lag])
        if not len(a):
            break
        a = a[np.bitwise_count(near[a] ^ near[a + lag]) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= bits]
        links.append((prints[a], prints[a + lag]))
    empty = np.zeros(0, np.uint64)
    return tuple(np.concatenate([empty, *x]) for x in (zip(*links) if links else ((), ())))


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints within ``bits`` of each other."""
    e = embedded(F.col("fingerprint"))
    cells = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("grid"), e.bitwiseAND(F.lit(m)).alias("cell"))
        for i, m in enumerate(cell_masks(bits))])).alias("at")).select(
            F.xxhash64("at.grid", "at.cell").alias("cell"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(n: int) -> pa.RecordBatch:
            a, b = link_cells(cell[:n], fp[:n], bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              names=["a", "b"])

        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy().view(np.uint64)])
            if n := int(np.searchsorted(cell, cell[-1])) if len(cell) else 0:
                yield out(n)  # the last cell may go on in the next batch
                cell, fp = cell[n:], fp[n:]
        if len(cell):
            yield out(len(cell))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest id of its group.

    Groups are the connected components of documents whose fingerprints,
    taken over shingles of ``words`` words, differ in at most ``bits`` bits.
    A text with fewer words is one shingle; null and wordless texts have
    fingerprint zero and link like any other.  Repeated rows give a row
    each, an empty table none; other columns are not carried.
    """
    made = stored(fingerprints(docs, words, id_col, text_col), "simhash")
    nodes = made.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = components(near_links(nodes, bits)).toDF("fingerprint", "root")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (made.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(id_col, "fingerprint", "component_id"))
