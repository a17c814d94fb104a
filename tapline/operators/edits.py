"""What members changed in their posts, from snapshots of the same pages."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.extract import page_posts

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def common_words(old: list[str], new: list[str]) -> int:
    """Length of the longest common subsequence of two word lists.

    Each word of ``new`` updates a whole row of the usual table at once: the
    row is held as the bits of one integer.
    """
    same = 0
    while same < min(len(old), len(new)) and old[same] == new[same]:
        same += 1
    old, new = old[same:], new[same:]
    where: dict[str, int] = {}
    for i, word in enumerate(old):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(old)) - 1
    row = full
    for word in new:
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return same + len(old) - row.bit_count()


def _shared(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([common_words(a.split(" "), b.split(" ")) if a and b else 0 for a, b in zip(old, new)], dtype="int32")


def post_edits(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot in which a post's own words differ from the one before.

    ``snapshots`` has ``name``, ``number``, ``html`` and ``fetched_at``.  If
    several pages fetched at one time hold the post, the one with the highest
    number counts.  ``removed`` and ``added`` are the fewest words to take
    out and put in; a moved or replaced word counts in both.
    """
    pages = snapshots.where((F.col("number") >= 1) & F.col("html").isNotNull())
    posts = page_posts(pages, keep=["name", "number", "fetched_at"], fields=["own_text"], with_html=False)
    text = F.regexp_replace(F.regexp_replace("p.own_text", r"(?U)\s+", " "), "^ | $", "")
    shown = (posts.where(F.col("post_id").isNotNull()).groupBy("post_id", "fetched_at")
             .agg(F.max(F.struct("number", F.col("name").alias("thread_name"), "place", text.alias("new_text"))).alias("s"))
             .select("post_id", "fetched_at", "s.thread_name", "s.new_text"))
    # A post has a few snapshots, however many posts there are.
    before = F.lag("new_text").over(Window.partitionBy("post_id").orderBy("fetched_at"))
    changed = shown.withColumn("old_text", before).where(F.col("old_text") != F.col("new_text"))
    shared = F.pandas_udf(_shared, "int")("old_text", "new_text")

    def words(c: str):
        return F.when(F.col(c) == "", 0).otherwise(F.size(F.split(c, " ")))

    return changed.withColumn("shared", shared).select(
        "post_id", "fetched_at", "thread_name", "old_text", "new_text",
        (words("old_text") - F.col("shared")).alias("removed"), (words("new_text") - F.col("shared")).alias("added"))
