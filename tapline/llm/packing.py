"""Packing documents into training sequences of a fixed token capacity.

Documents are tokenized once and cut only where they exceed the capacity.
How sequences are filled depends on the pieces' lengths alone, and there
are no more lengths than the capacity, so the whole corpus is planned from
its length histogram, whatever its size:

* Pieces above a third of the capacity fit at most two to a sequence.  From
  the longest down, each takes the longest remaining one that fits.
* Shorter pieces, from the longest down, go into the smallest gap that
  holds them; sequences are opened only when no gap does.

The plan is a table of runs ("pieces 500 to 899 of length 812 go to
sequences 7000 to 7399 at offset 2100"), in which every piece finds its
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import kept_in_worker, slices, stored, utf8
from tapline.llm.wordids import WordIds

RANK_BITS = 44


def tokenize(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, cached_words: int,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece``, ``start``, ``ids``, ``length``.

    ``part`` and ``slot`` number the pieces of one length within a task.
    They hold for one run of the task only, so store the result before use.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("length", T.IntegerType()), T.StructField("part", T.IntegerType()),
        T.StructField("slot", T.LongType())])
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("words", vocabulary, cached_words), lambda: WordIds(vocabulary, cached_words))
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches):
            # Case does not matter to the tokenizer, except in special tokens such as <|end|>.
            texts = [(t if b"<|" in t else t.lower()).split() for t in utf8(batch.column(1))]
            words.learn(texts)
            row, piece, start, ids, slot = [], [], [], [], []
            for i, text in enumerate(texts):
                whole = b"".join(map(words.__getitem__, text)) + end
                for at in range(0, len(whole), step):
                    cut = whole[at:at + step]
                    row.append(i)
                    piece.append(at // step)
                    start.append(at // 4)
                    ids.append(cut)
                    slot.append(seen[len(cut)])
                    seen[len(cut)] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([len(x) // 4 for x in ids], pa.int32()),
                 pa.array([part] * len(row), pa.int32()), pa.array(slot, pa.int64())],
                names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, pieces, first sequence, offset) that place all pieces."""
    left, used, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, count)
    rooms: list[int] = []  # the keys of gaps that have sequences, ascending
    opened = 0

    def put(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, used[length], n, first, offset))
        used[length] += n
        left[length] -= n

    def leave(room: int, first: int, n: int) -> None:
        if room:
            if not gaps[room]:
                bisect.insort(rooms, room)
            gaps[room].append((first, n))

    lengths = sorted(x for x in left if left[x])
    large = [x for x in lengths if 3 * x > capacity]
    for a in reversed(large):
        at = bisect.bisect_right(large, capacity - a) - 1
        while left[a]:
            while at >= 0 and left[large[at]] < 1 + (large[at] == a):
                at -= 1
            b = large[at] if at >= 0 else 0
            n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, n, opened, 0)
            if b:
                put(b, n, opened, a)
            leave(capacity - a - b, opened, n)
            opened += n
    for a in reversed(lengths[:len(lengths) - len(large)]):
        while left[a]:
            at = bisect.bisect_left(rooms, a)
            if at == len(rooms):
                each = min(capacity // a, left[a])
                n = left[a] // each
                for k in range(each):
                    put(a, n, opened, k * a)
                leave(capacity - each * a, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, there = gaps[room].pop()
            n = min(there, left[a])
            if n < there:
                gaps[room].append((first + n, there - n))
            if not gaps[room]:
                rooms.pop(at)
            put(a, n, first, capacity - room)
            leave(room - a, first, n)
    return runs


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", cached_words: int = 600_000) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the JSON text of a tokenizer whose pieces never cross
    white space.  Returns per piece: the id, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids, as in a token file), their checksum
    ``ids_crc32``, ``sequence_id`` and ``offset``; the pieces of a sequence leave no gap between them.

    Each Python worker remembers the ids of ``cached_words`` words, about 200 bytes
    each; fewer save memory and cost time.

    A null or empty text is the end token alone.  Repeated rows are packed
    each; an empty table gives no rows.  Other columns are not carried.
    """
    # With the checksum stored, readers that only need places and checksums never move the ids again.
    pieces = stored(tokenize(docs, vocabulary, capacity, end_id, cached_words, id_col, text_col)
                    .withColumn("ids_crc32", F.crc32("ids")), "packing")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"))
    # One row per length: at most `capacity` rows.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_runs(histogram, capacity)), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << RANK_BITS) + runs[:, 1]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        run = np.searchsorted(keys, (length.to_numpy().astype(np.int64) << RANK_BITS) + number, "right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 3] + number - runs[run, 1], "offset": runs[run, 4]})

    placed = pieces.join(offsets, ["length", "part"]).withColumn("place", place("length", F.col("slot") + F.col("skip")))
    return placed.select(id_col, "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                         "place.*")
