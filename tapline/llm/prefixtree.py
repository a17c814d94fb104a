"""The tree of shared beginnings of conversations whose opening turns were exchanged.

A conversation is rebuilt from the first turns of another one and its own
later turns.  No rebuilt text is ever made: a turn is known by a digest, its
reference, and a sequence of turns by a product over the references,

    product(r1 … rn) = r1 * B^(n-1) + … + rn   (mod 2^127 - 1)

in which the product of two sequences joined follows from the products of
both and the length of the second.  Equal products at one depth are one node
of the tree, and the references of their last turns are checked to be equal.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.batches import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODULUS = 2 ** 127 - 1
BASE = 0x5DEECE66D2545F4914F6CDD1D6A09E66
BACK = pow(BASE, -1, MODULUS)
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one conversation that are summed by one task at a time.
BLOCK = 4096


def joined(first: int, second: int, length: int) -> int:
    """Product of two sequences in a row; ``length`` is that of the second."""
    return (first * pow(BASE, length, MODULUS) + second) % MODULUS


def product(references: list[bytes]) -> int:
    out = 0
    for r in references:
        out = joined(out, int.from_bytes(r), 1)
    return out


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their place in and the product of their part of the conversation.

    The sort is global, so that a very long conversation is cut into parts;
    ``part`` numbers them in order.
    """
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("ref")]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at, value = TaskContext.get().partitionId(), None, 0, 0
        for b in batches:
            places, values = [], []
            for conv, ref in zip(b["conv_id"].to_pylist(), b["ref"].to_pylist()):
                if conv != last:
                    last, at, value = conv, 0, 0
                at, value = at + 1, joined(value, int.from_bytes(ref), 1)
                places.append(at)
                values.append(value.to_bytes(16))
            yield pa.RecordBatch.from_arrays(
                [b["conv_id"], pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64()),
                 pa.array(values, pa.binary()), b["ref"], b["words"]],
                names=["conv_id", "part", "place", "product", "ref", "words"])

    ordered = turns.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return ordered.select("conv_id", "ref", "words").mapInArrow(
        run, "conv_id long, part int, place long, product binary, ref binary, words long")


def earlier_parts(turns: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Length and product of what comes before each later part of a cut conversation.

    A sorted partition can hold a later part of one conversation only, so
    there are fewer entries than partitions.
    """
    parts = turns.groupBy("conv_id", "part").agg(F.max(F.struct("place", "product")).alias("end"))
    cut = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    out, last, length, value = {}, None, 0, 0
    for conv, part, end in sorted(parts.join(cut, "conv_id", "left_semi").collect()):
        if conv != last:
            last, length, value = conv, 0, 0
        out[conv, part] = (length, value)
        length, value = length + end[0], joined(value, int.from_bytes(end[1]), end[0])
    return out


def rebuilt_turns(turns: DataFrame, exchange: int, most: int) -> DataFrame:
    """One row per rebuilt conversation and depth: the product of its first turns, and of one turn less.

    The first ``h`` turns come from the conversation whose id is the next
    multiple of ``exchange`` below, where ``h`` is a hash of the id below ``most``.
    """
    before = earlier_parts(turns)
    opening = F.slice(F.array_sort(F.collect_list(F.when(
        F.col("place") < most, F.struct("part", "place", "ref", "words")))), 1, most - 1)
    convs = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), opening.alias("own"))
    heads = convs.select(F.col("conv_id").alias("head_id"), F.col("own").alias("head"))
    h = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    plans = (convs.withColumn("head_id", F.col("conv_id") - F.col("conv_id") % exchange).join(heads, "head_id", "left")
             .select("conv_id", "n", h.alias("h"), F.slice("own", 1, h).getField("ref").alias("own"),
                     F.slice(F.coalesce("head", F.array().cast(convs.schema["own"].dataType)), 1, h).alias("head")))
    plans = stored(plans, "conversations")
    schema = "conv_id long, depth long, product binary, above binary, ref binary, words long, last boolean"

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["conv_id", "depth", "product", "above", "ref", "words", "last"])

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for p in b.to_pylist():
                value, ends = 0, len(p["head"]) if p["n"] <= p["h"] else -1
                rows.append((p["conv_id"], 0, value.to_bytes(16), None, None, 0, ends == 0))
                for depth, turn in enumerate(p["head"], 1):
                    above, value = value, joined(value, int.from_bytes(turn["ref"]), 1)
                    rows.append((p["conv_id"], depth, value.to_bytes(16), above.to_bytes(16), turn["ref"],
                                 turn["words"], ends == depth))
            yield table(rows)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, change, power, at = None, 0, 1, 0
        for b in batches:
            rows = []
            for t in b.to_pylist():
                conv, h = t["conv_id"], t["h"]
                length, value = before.get((conv, t["part"]), (0, 0))
                place = length + t["place"]
                if place <= h:
                    continue
                if conv != last:
                    # What the exchanged opening adds to every product, before it is shifted.
                    last, change = conv, product([x["ref"] for x in t["head"]]) - product(t["own"])
                    power, at = pow(BASE, place - h, MODULUS), place
                if at != place:
                    power = power * BASE % MODULUS if place == at + 1 else pow(BASE, place - h, MODULUS)
                    at = place
                whole = (joined(value, int.from_bytes(t["product"]), t["place"]) + change * power) % MODULUS
                above = (whole - int.from_bytes(t["ref"])) * BACK % MODULUS
                rows.append((conv, len(t["head"]) + place - h, whole.to_bytes(16), above.to_bytes(16), t["ref"],
                             t["words"], place == t["n"]))
            yield table(rows)

    own = turns.join(plans, "conv_id").select("conv_id", "part", "place", "product", "ref", "words", "n", "h", "own", "head")
    return plans.mapInArrow(openings, schema).unionByName(own.mapInArrow(later, schema))


def id_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node.

    The ids of a node are streamed through one task, a batch at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(found: list) -> pa.RecordBatch:
            depths, products, digests = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(depths, pa.int64()), pa.array(products, pa.binary()), pa.array(digests, pa.string())],
                names=["depth", "product", "ends_sha256"])

        node, digest = None, None
        for b in batches:
            found = []
            for key in zip(b["depth"].to_pylist(), b["product"].to_pylist(), b["conv_id"].to_pylist()):
                if key[:2] != node:
                    if node is not None:
                        found.append((*node, digest.hexdigest()))
                    node, digest = key[:2], hashlib.sha256(str(key[2]).encode())
                else:
                    digest.update(b",%d" % key[2])
            yield done(found)
        if node is not None:
            yield done([(*node, digest.hexdigest())])

    ends = rows.where("last").select("depth", "product", "conv_id").repartition("depth", "product")
    return ends.sortWithinPartitions("depth", "product", "conv_id").mapInArrow(
        run, "depth long, product binary, ends_sha256 string")


def sums_from_below(rows: DataFrame, values: list[str]) -> DataFrame:
    """``values`` summed from each depth of a conversation to its end.

    First over blocks of depths, then within them, so that a very long
    conversation is spread over tasks.
    """
    block = F.floor(F.col("depth") / BLOCK)
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(*[F.sum(v).alias(v) for v in values])
    after = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    deeper = blocks.select("conv_id", "block", *[F.coalesce(F.sum(v).over(after), F.lit(0)).alias(f"{v}_deeper") for v in values])
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.withColumn("block", block).join(deeper, ["conv_id", "block"])
    return both.select("depth", "product", *[(F.sum(v).over(within) + F.col(f"{v}_deeper")).alias(v) for v in values])


def conversation_tree(conversations: DataFrame, exchange: int = 20, most: int = 4) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, from the empty one down.

    Turns are ordered by ``turn``, null first, and by content where it
    repeats; a null role or text is empty; rows without ``conv_id`` take no
    part and other columns are left out.  An empty table gives no rows.
    ``saved_tokens`` counts the words of the last turns that all but one
    member could share, in the whole subtree.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    reference = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.substring(reference, 1, 32)).alias("ref"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = stored(rebuilt_turns(stored(placed_turns(turns), "conversations"), exchange, most), "conversations")
    node = ["depth", "product"]

    def same(c: str) -> Column:
        least = F.min(c)
        return F.when(least.eqNullSafe(F.max(c)), least).otherwise(
            F.raise_error(F.lit("two beginnings share a product")).cast("binary"))

    nodes = stored(rows.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                           same("above").alias("above"), same("ref").alias("ref"), F.max("words").alias("words")),
                   "conversations")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("product")).agg(
        F.count(F.lit(1)).alias("n_children"))
    known = nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # A node's own values go to its smallest member, and from there to all nodes above on that member's path.
    own = known.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    values = ["n_leaves", "saved_tokens"]
    paths = rows.select("conv_id", *node).join(own.select("conv_id").distinct(), "conv_id", "left_semi")
    below = sums_from_below(paths.join(own, ["conv_id", "depth"], "left").fillna(0, values), values)
    totals = below.groupBy(*node).agg(*[F.sum(v).cast("long").alias(v) for v in values])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("above"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (known.join(totals, node).join(id_digests(rows), node, "left").join(parents, ["depth", "above"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
