"""Removing passages that occur more than once, at any byte position.

Every start position of every text is a suffix, of which only the first
``LENGTH`` bytes matter: two suffixes that agree on them are a repeated
passage.  Suffixes are grouped by hashes, never put in order, and whatever
stands alone leaves after each pass:

1. The first key is a gram of 145 bytes: among those inside a suffix's
   first 400 bytes, the one with the least hash.  Neighbouring suffixes
   mostly share it, so a run of them is one row.  A text that holds the same
   run many times, such as a line repeated all over, has one row for all.
2. The second key is the whole text under such a run.  Runs that agree on
   it are repeated throughout.
3. Where runs agree on the gram only, their suffixes are compared one by one
   on all 400 bytes.

Hashes are 64 bits wide and are compared only among rows that agree on the
gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices, stored, utf8

LENGTH = 400
#: Grams within the first bytes of a suffix; a power of two.
REACH = 256
GRAM = LENGTH - REACH + 1
#: Suffixes handled at once; positions within fit into ``PLACE`` bits.
BLOCK, PLACE = 1 << 17, 18
BASE = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any substring of up to a block, from sums over its start."""

    def __init__(self) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(BLOCK + LENGTH + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.letters = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.up[:len(data)])])

    def between(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return scramble((sums[end] - sums[start]) * self.down[:len(sums)][start])

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of suffixes, gram and whole text of each run that shares a gram."""
        sums = self.sums(data)
        grams = self.between(sums, slice(None, -GRAM), slice(GRAM, None))
        low = np.uint64((1 << PLACE) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = (least & low).astype(np.int64)
        start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        count = np.diff(np.r_[start, len(at)])
        whole = self.between(sums, start, start + count + LENGTH - 1) ^ scramble(count.astype(np.uint64))
        return start, count, grams[at[start]], whole


def pack(texts: DataFrame, carry: str) -> DataFrame:
    """Column ``carry``, compressed ``text`` and ``key``; compression halves what a join moves."""
    schema = T.StructType([T.StructField("carried", texts.schema[carry].dataType), T.StructField("packed", T.BinaryType()),
                           T.StructField("key", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        press = ZstdCompressor(level=1)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [press.compress(t) for t in utf8(batch.column(1))], pa.binary()), batch.column(2)], names=schema.names)

    return texts.select(F.col(carry).alias("carried"), "text", "key").mapInArrow(run, schema)


def text_runs(texts: DataFrame) -> DataFrame:
    """One row per text and distinct run in it, with all places where it starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                data, found = np.frombuffer(text, np.uint8), []
                for at in range(0, len(data) - LENGTH + 1, BLOCK):
                    start, count, gram, whole = hasher.runs(data[at:at + BLOCK + LENGTH - 1])
                    found.append((gram, whole, start + at, count))
                if not found:
                    continue
                gram, whole, start, count = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((start, whole, gram))
                gram, whole, start, count = gram[order], whole[order], start[order], count[order]
                first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1])])
                rows.append((gram[first].view(np.int64), whole[first].view(np.int64), np.full(len(first), key), count[first],
                             np.diff(np.r_[first, len(start)]), start))
            if rows:
                gram, whole, key, count, times, start = (np.concatenate(c) for c in zip(*rows))
                starts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(times)], pa.int32()), pa.array(start, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(whole), pa.array(key, pa.int64()), starts,
                                                  pa.array(count, pa.int32())], names=["gram", "whole", "key", "starts", "count"])

    return texts.select("key", "text").mapInArrow(run, "gram long, whole long, key long, starts array<long>, count int")


def compare_runs(runs: DataFrame) -> DataFrame:
    """Runs that are ``repeated`` throughout, and one of each text to compare further.

    Reads rows in order of gram and text and holds one batch at a time,
    however many rows share a gram.
    """
    names = ["key", "starts", "count", "gram", "repeated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the final row so far: its columns, whether it repeats and whether its gram has other texts

        def out(c: list[pa.Array], pick: np.ndarray, repeated: bool) -> pa.RecordBatch:
            pick = pa.array(pick)
            some = [c[i].filter(pick) for i in (2, 3, 4, 0)]
            return pa.RecordBatch.from_arrays([*some, pa.array(np.full(len(some[0]), repeated))], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            c, before = batch.columns, (False, False)
            if last:
                c, before = [pa.concat_arrays([a, b]) for a, b in zip(last[0], c)], last[1:]
            gram, whole, times = c[0].to_numpy(), c[1].to_numpy(), c[3].value_lengths().to_numpy()
            same_gram = gram[1:] == gram[:-1]
            same_text = same_gram & (whole[1:] == whole[:-1])
            again = np.r_[before[0], same_text] | np.r_[same_text, False] | (times > 1)
            # The last row of each text stands for it; its gram has other texts before or after.
            ends, starts = np.r_[~same_text, False], np.r_[True, ~same_text]
            other = np.r_[before[1], same_gram & ~same_text]
            first = np.maximum.accumulate(np.where(starts, np.arange(len(other)), 0))
            other = other[first]
            alone = ends & (other | np.r_[same_gram & ~same_text, False])
            again_now = again.copy()
            again_now[-1] = False  # decided with the next batch
            yield out(c, again_now, True)
            yield out(c, alone, False)
            last = ([x[-1:] for x in c], bool(again[-1]), bool(other[-1]))
        if last:
            yield out(last[0], np.array([last[1]]), True)
            yield out(last[0], np.array([last[2]]), False)

    return (runs.repartition("gram").sortWithinPartitions("gram", "whole")
            .mapInArrow(run, "key long, starts array<long>, count int, gram long, repeated boolean"))


def compare_suffixes(texts: DataFrame, todo: DataFrame) -> DataFrame:
    """``key`` and ``start`` of suffixes, within the runs to do, that agree on all bytes with another."""
    lists = todo.groupBy("key").agg(F.collect_list(F.struct("start", "count", "gram")).alias("runs"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        hasher, open_text = Hasher(), ZstdDecompressor()
        for batch in slices(batches):
            code, keys, at = [], [], []
            for key, packed, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(open_text.decompress(packed), np.uint8)
                for r in runs:
                    sums = hasher.sums(data[r["start"]:r["start"] + r["count"] + LENGTH - 1])
                    found = hasher.between(sums, slice(None, -LENGTH), slice(LENGTH, None))
                    code.append((found ^ np.int64(r["gram"]).view(np.uint64)).view(np.int64))
                    keys.append(np.full(len(found), key))
                    at.append(np.arange(r["start"], r["start"] + len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (code, keys, at)],
                                             names=["code", "key", "start"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, taken = [np.zeros(0, np.int64)] * 3, False
        for batch in batches:
            c = [np.concatenate([a, b.to_numpy()]) for a, b in zip(last, batch.columns)]
            if len(c[0]):
                same = c[0][1:] == c[0][:-1]
                pick = np.r_[False, same] | np.r_[same, False]
                pick[0] &= not taken
                yield pa.RecordBatch.from_arrays([pa.array(c[1][pick]), pa.array(c[2][pick])], names=["key", "start"])
                last, taken = [x[-1:] for x in c], bool(pick[-1]) or (taken and len(c[0]) == 1)

    found = pack(texts, "key").join(lists, "key").select("key", "packed", "runs").mapInArrow(codes, "code long, key long, start long")
    return found.repartition("code").sortWithinPartitions("code").mapInArrow(repeated, "key long, start long")


def cut(texts: DataFrame, covers: DataFrame, id_type: T.DataType, id_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("kept", T.BinaryType()), T.StructField("spans", T.ArrayType(T.StructType([
                               T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        open_text = ZstdDecompressor()
        for batch in slices(batches):
            size, kept, spans = [], [], []
            for packed, covers in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = open_text.decompress(packed)
                merged: list[list[int]] = []
                for c in sorted(covers or (), key=lambda c: c["start"]):
                    if merged and c["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], c["end"])
                    else:
                        merged.append([c["start"], c["end"]])
                edges = [0, *(x for m in merged for x in m), len(text)]
                size.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(spans, pa.list_(span))], names=schema.names)

    lists = covers.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("covers"))
    return pack(texts, id_col).join(lists, "key", "left").select("carried", "packed", "covers").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a 400-byte passage covers which also starts anywhere else.

    Returns the id, ``n_bytes``, the remaining bytes ``kept`` and the removed
    ``spans`` in bytes.  Passages lie within one text, may overlap, and are
    judged on the texts as given, so no copy stays.  A null text is empty;
    texts under 400 bytes stay whole.  Repeated rows give a row each, an
    empty table none; other columns are not carried.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(id_col, text.alias("text"), F.xxhash64(id_col, text).alias("key"))
    runs = stored(compare_runs(text_runs(texts)), "repeats")
    whole = runs.where("repeated").select("key", "count", F.explode("starts").alias("start"))
    whole = whole.select("key", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))
    single = compare_suffixes(texts, runs.where("not repeated").select(
        "key", F.get("starts", 0).alias("start"), "count", "gram")).select("key", "start", (F.col("start") + LENGTH).alias("end"))
    return cut(texts, whole.union(single), docs.schema[id_col].dataType, id_col)
