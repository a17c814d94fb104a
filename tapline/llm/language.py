"""Language identification by pieces of a fixed public vocabulary.

Every language gets a probability for each piece.  A word's probability is
the sum over all ways to cut it into pieces, found by a forward pass over
its letters, so no single segmentation has to be right.  The probabilities
are learned by expectation maximisation from labelled texts: each round
counts how often a piece is expected in all segmentations of all words.

Only runs of letters count, in lower case.  Words of one length are
processed together, all languages at once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices, stored, utf8

#: Longer runs of letters are read in parts, which keeps the forward pass in range.
LETTERS = re.compile(r"[^\W\d_]{1,24}")
START = "▁"
CACHED_WORDS = 200_000
UNDETERMINED = "und"
UNKNOWN = -1


class Pieces:
    """Looks up which substrings of many words are pieces of the vocabulary."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        codes = np.zeros(len(pieces), np.uint64)
        for length in {len(p) for p in pieces}:
            at = [i for i, p in enumerate(pieces) if len(p) == length]
            letters = self.letters([pieces[i] for i in at], length)
            for k in range(length):
                codes[at] = codes[at] * self.BASE + letters[:, k]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.longest = max(map(len, pieces))

    @staticmethod
    def letters(words: list[str], length: int) -> np.ndarray:
        """Mixed code points, one row per word."""
        points = np.array(words, f"<U{length}").view("<u4").reshape(len(words), length).astype(np.uint64)
        mixed = (points + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def found(self, words: list[str], length: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece number or UNKNOWN per word) by end; single letters always."""
        letters = self.letters(words, length)
        codes = np.zeros((len(words), length), np.uint64)
        for end in range(1, length + 1):
            # codes[:, start] is the code of letters[start:end]
            codes[:, :end] = codes[:, :end] * self.BASE + letters[:, end - 1:end]
            for start in range(max(0, end - self.longest), end):
                at = np.minimum(np.searchsorted(self.codes, codes[:, start]), len(self.codes) - 1)
                piece = np.where(self.codes[at] == codes[:, start], self.order[at], UNKNOWN)
                if end - start == 1 or (piece >= 0).any():
                    yield start, end, piece


@dataclass
class Model:
    """``prob``: one row per piece and a last one for letters outside the vocabulary."""

    languages: list[str]
    pieces: list[str]
    prob: np.ndarray

    def log_words(self, pieces: Pieces, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for length, at in by_length(words).items():
            out[at] = np.log(np.maximum(forward(pieces, [words[i] for i in at], length, self.prob)[-1], 1e-280))
        return out


def by_length(words: list[str]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for i, w in enumerate(words):
        groups[len(w)].append(i)
    return groups


def share(prob: np.ndarray, piece: np.ndarray, single: bool) -> np.ndarray:
    """Probabilities of the pieces; what is no piece has none unless it is one letter."""
    p = prob[piece]  # UNKNOWN takes the last row
    return p if single else p * (piece >= 0)[:, None]


def forward(pieces: Pieces, words: list[str], length: int, prob: np.ndarray) -> list[np.ndarray]:
    """Probability of the first 0, 1, ... letters over all segmentations."""
    sums = [np.ones((len(words), prob.shape[1]))] + [0.0] * length
    for start, end, piece in pieces.found(words, length):
        sums[end] = sums[end] + sums[start] * share(prob, piece, end - start == 1)
    return sums


def expected(pieces: Pieces, words: list[str], counts: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``counts`` (words by languages) of the words."""
    total = np.zeros_like(prob)
    for length, at in by_length(words).items():
        some, spans = [words[i] for i in at], []
        sums = [np.ones((len(some), prob.shape[1]))] + [0.0] * length
        for start, end, piece in pieces.found(some, length):
            p = share(prob, piece, end - start == 1)
            spans.append((start, end, piece, p))
            sums[end] = sums[end] + sums[start] * p
        rest = [0.0] * length + [counts[at] / np.maximum(sums[-1], 1e-280)]
        for start, end, piece, p in sorted(spans, key=lambda s: -s[0]):
            rest[start] = rest[start] + p * rest[end]
        for start, end, piece, p in spans:
            weight = sums[start] * p * rest[end]
            for k in range(prob.shape[1]):
                total[:, k] += np.bincount(piece % len(prob), weight[:, k], len(prob))
    return total


def even_share(counts: list[int], total: int) -> float:
    """The most that each may keep of its count so that all together keep at most ``total``."""
    for i, n in enumerate(sorted(counts)):
        share = total / (len(counts) - i)
        if n > share:
            return share
        total -= n
    return max(counts)


def fit(docs: DataFrame, pieces: list[str], most_docs: int = 20_000, rounds: int = 3,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from at most about ``most_docs`` labelled texts, picked by a hash of their ids.

    Rare languages keep all their texts; the others share what is left evenly.
    The word counts stay distributed; only a table of pieces by languages
    reaches the driver.  Rows without a text or language are skipped.  With
    no labelled row at all the model knows no language.
    """
    pieces = sorted({p.lower() for p in pieces})
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    by_lang = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(by_lang)
    if not languages:
        return Model([], pieces, np.ones((len(pieces) + 1, 0)))
    most = even_share(list(by_lang.values()), most_docs)
    below = F.create_map(*[F.lit(x) for lang, n in by_lang.items() for x in (lang, int(min(1.0, most / n) * 1_000_000) + 1)])
    sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < below[F.col(lang_col)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words[lang].update(LETTERS.findall(text.decode().lower()))
            rows = [(k, START + w, n) for k, c in words.items() for w, n in c.items()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)] if rows else
                                             [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64())],
                                             names=["lang", "word", "n"])

    counts = sample.select(lang_col, text_col).mapInArrow(count, "lang string, word string, n long")
    # One row per word, with its count in each language.
    words = stored(counts.groupBy("word").pivot("lang", languages).agg(F.sum("n")).na.fill(0), "language")
    schema = T.StructType([T.StructField("piece", T.IntegerType())] + [
        T.StructField(f"n{k}", T.DoubleType()) for k in range(len(languages))])
    prob = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        def expect(frames: Iterator[pd.DataFrame], prob: np.ndarray = prob) -> Iterator[pd.DataFrame]:
            table, total = Pieces(pieces), np.zeros_like(prob)
            for f in frames:
                total += expected(table, f["word"].tolist(), f.iloc[:, 1:].to_numpy(float), prob)
            used = np.flatnonzero(total.any(1))
            yield pd.DataFrame(total[used], columns=schema.names[1:]).assign(piece=used)[schema.names]

        # At most one row per piece of the vocabulary.
        sums = words.mapInPandas(expect, schema).groupBy("piece").sum(*schema.names[1:]).toPandas()
        total = np.full_like(prob, 0.05)
        total[sums["piece"]] += sums.iloc[:, 1:].to_numpy()
        prob = total / total.sum(0)
    return Model(languages, pieces, prob)


def reader(model: Model) -> Callable[[pa.Array], tuple[list[str], list[float]]]:
    """A function from texts to their languages and scores, with a memory for words."""
    pieces, place, logs = Pieces(model.pieces), {}, np.zeros((0, len(model.languages)), np.float32)

    def read(column: pa.Array) -> tuple[list[str], list[float]]:
        nonlocal place, logs
        texts = [LETTERS.findall(t.decode().lower()) for t in utf8(column)]
        new = list(set().union(*texts).difference(place))
        if len(place) + len(new) > CACHED_WORDS:
            place, logs, new = {}, logs[:0], list(set().union(*texts))
        place.update(zip(new, range(len(logs), len(logs) + len(new))))
        logs = np.concatenate([logs, model.log_words(pieces, [START + w for w in new])])
        lang, score = [], []
        for words in texts:
            if not words or not model.languages:
                lang.append(UNDETERMINED)
                score.append(0.0)
                continue
            total = logs[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(0, dtype=float)
            best = int(total.argmax())
            lang.append(model.languages[best])
            score.append(float(1 / np.exp(total - total[best]).sum()))
        return lang, score

    return read


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every text, read to its end.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated
    rows give a row each, an empty table none; other columns are not carried.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(model)
        for batch in slices(batches):
            lang, score = read(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()),
                                              pa.array(score, pa.float64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def in_known_language(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows, with all columns, whose text has a language: all but those without a letter.

    A text that fits several languages alike stays.  If the model knows no
    language, nothing can be told of any text, and all rows stay.
    """
    if not model.languages:
        return docs
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(model)
        for batch in slices(batches, at):
            yield batch.filter(pa.array([s > 0 for s in read(batch.column(at))[1]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
