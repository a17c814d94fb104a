"""Text quality by logistic regression over hashed word n-grams.

Words and runs of marks are tokens; single tokens and pairs of neighbours
are hashed to a fixed number of weights.  A text is a sparse vector of its
distinct features, scaled to length one, and its score a sparse dot product.
Weights are learned by follow-the-regularised-leader updates: each task goes
through its share of the labelled texts, and the tasks' states are averaged
after every round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices, stored, utf8

TOKENS = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
CACHED_WORDS = 400_000
BITS = 18
PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1


class WordHashes(dict):
    """Words between white space to the hashes of their tokens, as bytes."""

    def __missing__(self, word: bytes) -> bytes:
        from xxhash import xxh64_digest

        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = b"".join(map(xxh64_digest, TOKENS.findall(word)))
        return value


def features(text: bytes, words: WordHashes) -> np.ndarray:
    """The distinct weights that a text uses; the first stands for every text."""
    one = np.frombuffer(b"".join(map(words.__getitem__, text.split())), "<u8")
    # A word that follows itself is the same feature whatever the word.
    two = np.where(one[:-1] == one[1:], PAIR, (one[:-1] * PAIR) ^ one[1:])
    shift = np.uint64(64 - BITS)
    used = np.zeros(1 << BITS, bool) if len(one) > 1 << BITS else None
    slots = np.concatenate([one >> shift, (two * PAIR) >> shift]).astype(np.int64)
    if used is None:
        return np.unique(np.append(slots, 0))
    used[slots] = used[0] = True
    return np.flatnonzero(used)


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def probability(w: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(w.sum() / np.sqrt(len(w)) * SCALE, -30, 30))))


#: Texts use hundreds of features of which few tell; this lets a few decide.
SCALE = 4.0


@dataclass
class Model:
    weights: np.ndarray


def fit(labelled: DataFrame, most_docs: int = 20_000, tasks: int = 8, rounds: int = 3,
        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Learn from at most about ``most_docs`` labelled texts, picked by a hash of their ids.

    Rows without a label are skipped; a null text is empty.  With no
    labelled row every score is one half.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    keep = min(1.0, most_docs / max(1, rows.count()))
    order = F.xxhash64(F.lit("order"), F.col(id_col))
    sample = stored(rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(keep * 1_000_000) + 1).select(
        F.pmod(order, F.lit(tasks)).alias("share"), order.alias("at"), F.col(text_col).alias("text"),
        F.col(label_col).cast("int").alias("label")), "quality")
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(rounds):
        def learn(frames: Iterator[pd.DataFrame], z0: np.ndarray = z, n0: np.ndarray = n) -> Iterator[pd.DataFrame]:
            z, n, words, seen = z0.copy(), n0.copy(), WordHashes(), 0
            for f in frames:
                for text, label in zip(f["text"], f["label"]):
                    x = features((text or "").encode(), words)
                    w = weights(z[x], n[x])
                    g = (probability(w) - label) * SCALE / np.sqrt(len(x))
                    z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / ALPHA * w
                    n[x] += g * g
                    seen += 1
            if seen:
                at = np.flatnonzero(n)
                yield pd.DataFrame({"slot": at, "z": z[at] * seen, "n": n[at] * seen, "docs": seen})

        states = (sample.repartition(tasks, "share").sortWithinPartitions("at")
                  .mapInPandas(learn, "slot int, z double, n double, docs long"))
        # At most one row per weight; slot 0 is in use by every task.
        got = states.groupBy("slot").agg(F.sum("z").alias("z"), F.sum("n").alias("n"),
                                         F.sum("docs").alias("docs")).toPandas()
        if len(got):
            total = got["docs"].max()
            z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
            z[got["slot"]], n[got["slot"]] = got["z"] / total, got["n"] / total
    return Model(weights(z, n).astype(np.float32))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 of every whole text; higher means better quality.

    A null text counts as empty.  Repeated rows give a row each, an empty
    table none; other columns are not carried.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in slices(batches):
            scores = [probability(model.weights[features(t, words)]) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
