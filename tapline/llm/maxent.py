"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class in the context, times that of the
word within its class.  Classes are groups of word endings that occur next
to the same endings.  The class model is a softmax over hashed features: the
last word, skipped words before it, and pairs of endings.

The words of a class are dealt to subclasses by their hashes.  A second
softmax chooses the subclass by the word counts and by hashed features of the
class with the last word and the one before it.  Words that share a subclass
share what is learned from contexts, and divide its probability by their counts.

Every round, each task compares how often classes and subclasses follow their
features with how often the model expects them; the sums over all tasks move
the weights.

Word counts never reach the driver.  The most frequent words, of bounded
number, travel to the tasks; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices, stored, utf8
from tapline.llm.hashing import LONG, short_hashes

CACHED_WORDS = 300_000
#: Words are 64-bit codes whose last bits tell the ending; ending 0 is the end of a text.
ENDINGS = 1 << 10
END = np.uint64(1 << 20)
CLASSES = 32
FEATURES, SLOTS, SLOT_BITS = 4, 1 << 15, np.uint64(15)
#: Subclasses of each class, and the number of context words that choose among them.
SUBCLASSES, NEAR = 32, 2
#: How many words may travel to the tasks, and how many tokens are processed at once.
COMMON_WORDS = 1 << 19
AT_ONCE = 1 << 17
#: The weights of so many tokens fit into a processor's cache.
IN_CACHE = 1 << 12
#: Slices of texts whose equal contexts are found together.
SLICES_TOGETHER = 4
BLOCK = 1 << 15
#: Tokens that a task should read at least, as its tables are large however little it reads.
TOKENS_PER_TASK = 1 << 21
#: Counts are compared as if each had been seen this often more.
PRIOR = 2.0


class WordCodes(dict):
    """Words to 8 bytes: 2 for the ending, 6 for the word's hash."""

    def __init__(self) -> None:
        from xxhash import xxh64_digest, xxh64_intdigest

        self.endings: dict[bytes, bytes] = {}
        #: Endings by the last one to three bytes as a number, with their count above it; 0 is not known yet.
        self.by_tail = np.zeros(4 << 24, np.uint16)
        self.digest, self.number = xxh64_digest, xxh64_intdigest

    def __missing__(self, word: bytes) -> bytes:
        last = word[-3:]
        ending = self.endings.get(last)
        if ending is None:
            ending = self.endings[last] = (1 + self.number(last) % (ENDINGS - 1)).to_bytes(2, "little")
        value = self[word] = ending + self.digest(word)[:6]
        return value


def word_endings(data: np.ndarray, end: np.ndarray, size: np.ndarray, by_tail: np.ndarray) -> np.ndarray:
    """Endings of the words whose last ``size`` bytes, three at most, stop at ``end``; new ones go to ``by_tail``."""
    four = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    tail = (four[end - size] & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[size]) + (size << 24)
    found = by_tail[tail]
    new = np.flatnonzero(found == 0)
    found[new] = by_tail[tail[new]] = 1 + short_hashes(data, end[new] - size[new], size[new]) % np.uint64(ENDINGS - 1)
    return found.astype(np.uint64)


def tokens(batch: pa.RecordBatch, words: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch's texts, each text closed by ``END``, and the texts' lengths.

    Words have the codes that ``words`` gives, which is asked for long ones only.
    """
    texts = utf8(batch.column(1))
    raw = b" ".join([*texts, bytes(8)]).lower()
    data = np.frombuffer(raw, np.uint8)
    inside = (data != 32) & (data - np.uint8(9) > 4)
    inside[-9:] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.r_[0, edges] if inside[0] else edges
    start, end = edges[::2], edges[1::2]
    size = end - start
    code = word_endings(data, end, np.minimum(size, 3), words.by_tail)
    code |= short_hashes(data, start, size).byteswap() << np.uint64(16)
    if len(words) > CACHED_WORDS:
        words.clear()
    for i in np.flatnonzero(size >= LONG).tolist():
        code[i] = int.from_bytes(words[raw[start[i]:end[i]]], "little")
    after = np.searchsorted(start, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1))
    return np.insert(code, after, END), np.diff(after, prepend=0) + 1


def earlier(ids: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The words one, two and three places before every token, 0 where its text has none."""
    before, starts = [], np.cumsum(lengths) - lengths
    place = np.arange(len(ids)) - np.repeat(starts, lengths)
    for back in (1, 2, 3):
        word = np.roll(ids, back)
        word[place < back] = 0
        before.append(word)
    return before


def features(before: list[np.ndarray]) -> np.ndarray:
    """Slots of every token's context, one row per kind of feature."""
    a, b, c = before
    ending = np.uint64(ENDINGS - 1)
    kinds = (a, b, (a & ending) * np.uint64(ENDINGS) + (b & ending), (a & ending) * np.uint64(ENDINGS) + (c & ending))
    return np.stack([((k + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64) + i * SLOTS
                     for i, k in enumerate(kinds)])


def kinds_of_slots(slots: np.ndarray) -> np.ndarray:
    """The slots of each kind of feature, counted from that kind's first."""
    return slots - np.arange(len(slots))[:, None] * SLOTS


def subclasses(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(16) & np.uint64(SUBCLASSES - 1)).astype(np.int64)


def near_features(before: list[np.ndarray], of: np.ndarray) -> np.ndarray:
    """Slots of every token's class with the words before it, one row per word."""
    mixed = of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.stack([(((b + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15) + mixed >> np.uint64(32))
                      * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64) + i * SLOTS
                     for i, b in enumerate(before[:NEAR])])


def parts(ids: np.ndarray, of: np.ndarray, before: list[np.ndarray]) -> Iterator[tuple]:
    """The same arrays for ``IN_CACHE`` tokens at a time."""
    for at in range(0, len(ids), IN_CACHE):
        some = slice(at, at + IN_CACHE)
        yield ids[some], of[some], [b[some] for b in before]


def summed_weights(slots: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    x = weights.take(slots[0], 0)
    x += bias
    for s in slots[1:]:
        x += weights.take(s, 0)
    return x


def softmax_logs(slots: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's chosen class under a softmax over the summed weights."""
    x = summed_weights(slots, weights, bias)
    picked = x[np.arange(len(x)), chosen]
    return picked - np.log(np.einsum("ij->i", np.exp(x, out=x)))


def packed(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Up to four columns of numbers below ``SLOTS`` as one."""
    key = np.uint64(0)
    for c in columns:
        key = key << SLOT_BITS | c.astype(np.uint64)
    return key


def add_odds(table: np.ndarray, contexts: list[np.ndarray], weights: np.ndarray, base: np.ndarray) -> None:
    """Add every token's softmax to the slots of its features; the table has a row per class.

    ``contexts`` are packed slots.  If ``base`` has several rows of biases, the
    number of the token's row comes last.  Equal contexts are computed once.
    """
    keys = np.sort(np.concatenate(contexts))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    times, keys, kinds = np.diff(np.r_[first, len(keys)]), keys[first], len(weights) // SLOTS
    room = np.empty((len(table), min(AT_ONCE, len(keys))))
    for at in range(0, len(keys), AT_ONCE):
        key, n = keys[at:at + AT_ONCE], times[at:at + AT_ONCE]
        columns = [(key >> SLOT_BITS * np.uint64(i) & np.uint64(SLOTS - 1)).astype(np.int64)
                   for i in reversed(range(kinds + base.ndim - 1))]
        slots, bias = columns[:kinds], base
        odds = room[:, :len(key)]
        for a in range(0, len(key), IN_CACHE):
            some = slice(a, a + IN_CACHE)
            if base.ndim == 2:
                bias = base.take(columns[-1][some], 0)
            x = summed_weights([s[some] + i * SLOTS for i, s in enumerate(slots)], weights, bias)
            np.exp(x, out=x)
            x *= (n[some] / np.einsum("ij->i", x)).astype(np.float32)[:, None]
            odds[:, some] = x.T
        # Contexts are in the order of their first slots.
        starts = np.flatnonzero(np.r_[True, slots[0][1:] != slots[0][:-1]])
        table[:, slots[0][starts]] += np.add.reduceat(odds, starts, axis=1)
        for i, s in enumerate(slots[1:], 1):
            for row, weight in zip(table, odds):
                row[i * SLOTS:(i + 1) * SLOTS] += np.bincount(s, weight, SLOTS)


def word_gains(ids: np.ndarray, of: np.ndarray, before: list[np.ndarray], shares: np.ndarray,
               weights: np.ndarray) -> np.ndarray:
    """Natural logarithms of how much likelier the contexts make each word within its class."""
    out = [np.zeros(0)]
    for some, kinds, near in parts(ids, of, before):
        sub = subclasses(some)
        out.append(softmax_logs(near_features(near, kinds), weights, shares.take(kinds, 0), sub) - shares[kinds, sub])
    return np.concatenate(out)


def blocks(table: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The parts of a table that hold anything, and their numbers."""
    found = [(i, table[at:at + BLOCK].astype(np.float32).tobytes()) for i, at in enumerate(range(0, len(table), BLOCK))
             if table[at:at + BLOCK].any()]
    return pa.array([b[0] for b in found], pa.int32()), pa.array([b[1] for b in found], pa.binary())


def merged(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of the tasks' tables, of fixed size; each block is summed as it streams in."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(data, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [t.astype(np.float32).tobytes() for t in total.values()], pa.binary())], names=["block", "data"])

    table = np.zeros(size, np.float32)
    for row in parts.select("block", "data").repartition("block").mapInArrow(merge, "block int, data binary").collect():
        data = np.frombuffer(row["data"], np.float32)
        table[row["block"] * BLOCK:][:len(data)] = data
    return table


def summed(docs: DataFrame, size: int, add: Callable[[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]], None]) -> np.ndarray:
    """The sum over all texts of a table that ``add`` fills from slices of tokens and texts' lengths."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = WordCodes(), np.zeros(size)
        add(table, (tokens(batch, words) for batch in slices(batches)))
        yield pa.RecordBatch.from_arrays(list(blocks(table)), names=["block", "data"])

    return merged(docs.mapInArrow(fill, "block int, data binary"), size)


def ending_classes(pairs: np.ndarray) -> np.ndarray:
    """The class of every ending, from how often endings follow each other; class 0 is the end alone."""
    seen = pairs.sum(0) + pairs.sum(1)
    beside = np.concatenate([pairs, pairs.T], axis=1)
    beside = np.sqrt(beside / np.maximum(beside.sum(1, keepdims=True), 1))
    words = np.arange(1, ENDINGS)
    centres = beside[words[np.argsort(-seen[1:], kind="stable")[:CLASSES - 1]]]
    for _ in range(15):
        near = (beside[words] @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, beside[words] * np.sqrt(seen[words])[:, None])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return np.concatenate([[0], near + 1])


@dataclass
class Model:
    """``counts`` has ``word`` and ``n``; ``within`` is the log10 of each class's total in it.

    ``shares`` has the natural logarithm of each subclass's share of its
    class, and ``near_weights`` what contexts add to it.
    """

    counts: DataFrame
    classes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    within: np.ndarray
    shares: np.ndarray
    near_weights: np.ndarray
    words: int
    total: int


def count(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """How often each word occurs, and how often each ending follows each other one."""
    names = ["word", "n", "block", "data"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = WordCodes(), np.zeros(ENDINGS * ENDINGS)
        for batch in slices(batches, most=16 << 20):
            ids = tokens(batch, words)[0]
            ending = (ids & np.uint64(ENDINGS - 1)).astype(np.int64)
            pairs += np.bincount(np.r_[0, ending[:-1]] * ENDINGS + ending, minlength=len(pairs))
            word, n = np.unique(ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), pa.nulls(len(n), pa.int32()),
                                              pa.nulls(len(n), pa.binary())], names=names)
        at, data = blocks(pairs)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.int64()), at, data], names=names)

    made = stored(docs.mapInArrow(run, "word long, n long, block int, data binary"), "maxent")
    counts = made.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counts, "maxent"), merged(made.where("block is not null"), ENDINGS * ENDINGS)


def move(weights: np.ndarray, seen: np.ndarray, due: Callable[[slice], np.ndarray], kinds: int) -> None:
    """One gradient step, observed less expected; on a log scale no step overshoots.

    The weights change in place, some slots at a time, as the tables are large.
    """
    for at in range(0, len(weights), BLOCK // 8):
        part = slice(at, at + BLOCK // 8)
        weights[part] += np.log((seen[part] + PRIOR) / (due(part) + PRIOR)) / kinds


def fit(docs: DataFrame, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from every text.  A null text is empty; an empty table gives even odds to all classes."""
    docs = docs.select(id_col, text_col)
    counts, pairs = count(docs)
    classes = ending_classes(pairs.reshape(ENDINGS, ENDINGS))
    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).cast("int")
    sub = F.shiftright("word", 16).bitwiseAND(F.lit(SUBCLASSES - 1)).cast("int")
    of_ending = F.array(*[F.lit(int(c)) for c in classes])
    # At most one row per subclass.
    by_sub = (counts.groupBy(F.get(of_ending, ending).alias("class"), sub.alias("sub"))
              .agg(F.sum("n").alias("n"), F.count("n").alias("words")).toPandas())
    n, kinds = np.zeros((CLASSES, SUBCLASSES)), np.zeros((CLASSES, SUBCLASSES))
    n[by_sub["class"], by_sub["sub"]], kinds[by_sub["class"], by_sub["sub"]] = by_sub["n"], by_sub["words"]

    in_class, kinds_in_class = n.sum(1), kinds.sum(1)
    share = np.maximum(n + 0.5 * kinds, 1e-6)
    share /= share.sum(1, keepdims=True)
    shares = np.log(share).astype(np.float32)
    bias = np.log((in_class + 1) / (in_class.sum() + CLASSES)).astype(np.float32)
    rows = FEATURES * SLOTS
    weights = np.zeros((rows, CLASSES), np.float32)

    near_weights = np.zeros((NEAR * SLOTS, SUBCLASSES), np.float32)
    of_classes, of_subclasses = rows * CLASSES, NEAR * SLOTS * SUBCLASSES

    def observe(table: np.ndarray, texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> None:
        chosen, beside = table[of_classes:][:of_subclasses].reshape(NEAR, -1), table[of_classes + of_subclasses:].reshape(NEAR, -1)
        for ids, lengths in texts:
            of, before = classes[(ids & np.uint64(ENDINGS - 1)).astype(np.int64)], earlier(ids, lengths)
            near, sub = near_features(before, of), subclasses(ids)
            for part, slots in zip(table[:of_classes].reshape(FEATURES, -1), kinds_of_slots(features(before))):
                part += np.bincount(slots * CLASSES + of, minlength=len(part))
            for i, slots in enumerate(kinds_of_slots(near)):
                chosen[i] += np.bincount(slots * SUBCLASSES + sub, minlength=chosen.shape[1])
                beside[i] += np.bincount(slots * CLASSES + of, minlength=beside.shape[1])

    # Joining small partitions keeps the tables that are shuffled in proportion to the texts.
    docs = docs.coalesce(1 + int(n.sum()) // TOKENS_PER_TASK)
    table = summed(docs, of_classes + of_subclasses + NEAR * SLOTS * CLASSES, observe)
    seen, chosen = table[:of_classes].reshape(rows, CLASSES), table[of_classes:][:of_subclasses].reshape(-1, SUBCLASSES)
    beside = table[of_classes + of_subclasses:].reshape(-1, CLASSES)
    for r in range(rounds):
        if r == 0:  # without weights, every context expects the overall shares
            due, due_near = (lambda p: seen[p].sum(1, keepdims=True) * np.exp(bias)), (lambda p: beside[p] @ share.astype(np.float32))
        else:
            def expect(table: np.ndarray, texts: Iterator[tuple[np.ndarray, np.ndarray]], weights: np.ndarray = weights,
                       near_weights: np.ndarray = near_weights) -> None:
                by_class, by_sub = table[:of_classes].reshape(CLASSES, -1), table[of_classes:].reshape(SUBCLASSES, -1)
                while some := list(islice(texts, SLICES_TOGETHER)):
                    contexts, near = [], []
                    while some:
                        ids, lengths = some.pop()
                        of, before = classes[(ids & np.uint64(ENDINGS - 1)).astype(np.int64)], earlier(ids, lengths)
                        contexts.append(packed(kinds_of_slots(features(before))))
                        near.append(packed([*kinds_of_slots(near_features(before, of)), of]))
                    add_odds(by_class, contexts, weights, bias)
                    add_odds(by_sub, near, near_weights, shares)

            table = summed(docs, of_classes + of_subclasses, expect)
            by_class, by_sub = table[:of_classes].reshape(CLASSES, -1), table[of_classes:].reshape(SUBCLASSES, -1)
            due, due_near = (lambda p: by_class[:, p].T), (lambda p: by_sub[:, p].T)
        move(weights, seen, due, FEATURES)
        move(near_weights, chosen, due_near, NEAR)
    return Model(counts, classes, weights, bias, np.log10(in_class + 0.5 * (kinds_in_class + 1)),
                 shares, near_weights, int(kinds.sum()), int(n.sum()))


def common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``COMMON_WORDS``, in order, and their counts."""
    level = F.floor(F.log2("n") * 8).cast("int")
    least, total = None, 0
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > COMMON_WORDS:
            break
        least = r["level"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    rows = counts.where(level >= least).toPandas().sort_values("word")
    return rows["word"].to_numpy(np.int64), rows["n"].to_numpy(float)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    Scores are log10 probabilities, ``base_score`` by word counts alone.
    Words are split at ASCII white space, without regard to the case of A-Z.
    A null text is empty and has its end as only token.  Repeated rows give
    a row each, an empty table none; other columns are not carried.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("row", T.LongType()), (id_col, docs.schema[id_col].dataType), ("n_tokens", T.LongType()), ("known", T.LongType()),
        ("seen", T.DoubleType()), ("odds", T.DoubleType()), ("rare", T.ArrayType(T.LongType())),
        ("gains", T.ArrayType(T.DoubleType())))])
    common, often = common_words(model.counts)
    logs = np.log10(often + 0.5)
    classes, weights, bias, within = model.classes, model.weights, model.bias, model.within
    shares, near_weights = model.shares, model.near_weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = WordCodes(), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            ids, lengths = tokens(batch, words)
            of, before = classes[(ids & np.uint64(ENDINGS - 1)).astype(np.int64)], earlier(ids, lengths)
            gains = word_gains(ids, of, before, shares, near_weights) / np.log(10)
            odds = np.concatenate([softmax_logs(features(some), weights, bias, kinds)
                                   for _, kinds, some in parts(ids, of, before)]).astype(float) / np.log(10) - within[of]
            ids = ids.view(np.int64)
            at = np.minimum(np.searchsorted(common, ids), max(len(common) - 1, 0))
            known = common[at] == ids if len(common) else np.zeros(len(ids), bool)
            seen = np.where(known, logs[at], 0.0) if len(common) else np.zeros(len(ids))
            odds += np.where(known, gains, 0.0)
            starts = np.cumsum(lengths) - lengths
            rare = np.add.reduceat((~known).astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(lengths))), batch.column(0), pa.array(lengths),
                pa.array(lengths - rare), pa.array(np.add.reduceat(seen, starts)), pa.array(np.add.reduceat(odds, starts)),
                *(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)], pa.int32()), pa.array(x[~known]))
                  for x in (ids, gains))],
                names=schema.names)
            row += len(lengths)

    made = stored(docs.select(id_col, text_col).mapInArrow(run, schema), "maxent")
    # Contexts say nothing of a word that was never learned, so its gain does not count.
    rare = (made.select("row", F.inline(F.arrays_zip("rare", "gains")).alias("word", "gain"))
            .join(model.counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_seen"),
                 F.sum(F.when(F.col("n").isNotNull(), F.col("gain"))).alias("rare_gain")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    each = float(np.log10(model.total + 0.5 * (model.words + 1)))
    return made.drop("rare", "gains").join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (seen - F.col("n_tokens") * each).alias("base_score"),
        (seen + F.col("odds") + F.coalesce("rare_gain", F.lit(0.0))).alias("score"))
