"""Following links to where they start: conversations and gift chains.

Links are followed by pointer doubling: in each round every row jumps to where
the row it points at points, so a chain of n links takes about log2(n)
rounds, each one join on ids.  Rows that have arrived no longer take part, so
a popular start does not gather its followers again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.extract import parsed_posts
from tapline.sources.keyed import KeyedStore


def follow(links: DataFrame, steps: KeyedStore) -> DataFrame:
    """The start of each row's chain (``root``), the number of ``steps`` to
    it, and whether the chain is a ``ring``.

    ``links`` has ``id`` and the ``parent`` it leads to, one row per id;
    ids that are only parents are starts.  In a ring the least id is the
    start.  Every round is written to ``steps``, so no plan grows.
    """
    rows = steps.write("links", links.select("id", "parent"))
    found = None
    span, most, round_ = 1, rows.count(), rows.select(
        "id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps"), F.least("id", "parent").alias("least"),
        F.lit(False).alias("there"))
    while True:
        ahead = round_.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"),
                              F.col("least").alias("next_least"), F.col("there").alias("next_there"))
        going = round_.where(~F.col("there")).join(ahead, "up", "left")
        moved = going.select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("least", "next_least").alias("least"), F.coalesce("next_there", F.lit(True)).alias("there"))
        round_ = steps.write("rounds", round_.where("there").unionByName(moved))
        span *= 2
        open_ = round_.where(~F.col("there"))
        if open_.isEmpty():
            break
        if span > most:
            # Whoever is still on the way after as many steps as there are links goes round in a ring.
            rings = steps.write("rings", open_.select("id", "least"))
            cut = rows.join(rings.where("id = least").select("id"), "id", "left_anti")
            found = follow(cut, steps)
            in_ring = rings.select("id", F.lit(True).alias("ring"))
            starts = rings.where("id = least").select("id", F.col("id").alias("root"), F.lit(0).cast("bigint").alias("steps"),
                                                      F.lit(False).alias("r"))
            return (found.withColumnRenamed("ring", "r").unionByName(starts).join(in_ring, "id", "left")
                    .select("id", "root", "steps", F.coalesce("ring", F.lit(False)).alias("ring")))
    return round_.select("id", F.col("up").alias("root"), "steps", F.lit(False).alias("ring"))


def reply_trees(posts: DataFrame, post_html: DataFrame, steps: KeyedStore) -> DataFrame:
    """One row per post: the post it answers, the post that started its
    conversation, its depth there and the conversation's size.

    A post answers the first post that it quotes directly and that is an
    earlier post of the same thread.
    """
    links = (parsed_posts(post_html, keep=["id"], fields=["quote_links"])
             .select("id", F.posexplode("p.quote_links").alias("at", "q")).where(F.col("q.depth") == 1)
             .select("id", "at", F.regexp_extract("q.href", r"#post-(\d+)$", 1).try_cast("bigint").alias("parent"))
             .where(F.col("parent") < F.col("id")))
    of = posts.select("id", "thread_name")
    answers = (links.join(of, "id").join(of.withColumnRenamed("id", "parent"), ["parent", "thread_name"])
               .groupBy("id").agg(F.min_by("parent", "at").alias("parent")))
    answers = steps.write("answers", answers)
    trees = follow(answers, steps).select("id", "root", "steps")
    placed = (of.join(answers, "id", "left").join(trees, "id", "left")
              .select("id", "thread_name", F.col("parent").alias("parent_id"), F.coalesce("root", "id").alias("root_id"),
                      F.coalesce("steps", F.lit(0)).alias("depth")))
    sizes = placed.groupBy("root_id").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "root_id").select("id", "thread_name", "parent_id", "root_id", "depth", "size")


def gift_chains(participants: DataFrame, steps: KeyedStore) -> DataFrame:
    """One row per participant: their place in the chain of givers of their round.

    A member gives to their stored target and to whoever names them as
    sender.  Members who would give to several or receive from several have
    contradicting links, which are all left out.
    """
    who = participants.select("thread_name", "user_id", "username", "sender_id", "target_id")
    known = who.select("thread_name", "user_id")
    pairs = (who.select("thread_name", F.col("user_id").alias("giver"), F.col("target_id").alias("taker"))
             .unionByName(who.select("thread_name", F.col("sender_id").alias("giver"), F.col("user_id").alias("taker")))
             .where("giver <> taker").distinct())
    for side in ("giver", "taker"):
        pairs = pairs.join(known.withColumnRenamed("user_id", side), ["thread_name", side], "left_semi")
    pairs = steps.write("gifts", pairs)

    def once(side: str) -> DataFrame:
        return pairs.groupBy("thread_name", side).agg(F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")

    clear = pairs.join(once("giver"), ["thread_name", "giver"]).join(once("taker"), ["thread_name", "taker"])
    member = [F.col("thread_name"), F.col("user_id")]
    chains = follow(clear.select(F.struct("thread_name", F.col("taker").alias("user_id")).alias("id"),
                                 F.struct("thread_name", F.col("giver").alias("user_id")).alias("parent")), steps)
    placed = who.withColumn("id", F.struct(*member)).join(chains, "id", "left").select(
        "thread_name", "user_id", "username", F.coalesce("root.user_id", "user_id").alias("chain_id"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("position"), F.coalesce("ring", F.lit(False)).alias("ring"))
    sizes = placed.groupBy("thread_name", "chain_id").agg(F.count(F.lit(1)).alias("length"))
    return placed.join(sizes, ["thread_name", "chain_id"]).select(
        "thread_name", "user_id", "username", "chain_id", "position", "length", "ring")


# DuckDB SQL of the gift chains, followed link by link.
GIFT_CHAINS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT l.thread_name, l.giver, l.taker
  FROM (SELECT thread_name, user_id AS giver, target_id AS taker FROM participants
        UNION SELECT thread_name, sender_id, user_id FROM participants) l
  JOIN participants g ON g.thread_name = l.thread_name AND g.user_id = l.giver
  JOIN participants t ON t.thread_name = l.thread_name AND t.user_id = l.taker
  WHERE l.giver <> l.taker),
clear AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY thread_name, giver) AS a,
                                count(*) OVER (PARTITION BY thread_name, taker) AS b FROM pairs) WHERE a = 1 AND b = 1),
walk AS (SELECT thread_name, user_id, user_id AS at, 0 AS n FROM participants
         UNION ALL
         SELECT w.thread_name, w.user_id, c.giver, w.n + 1 FROM walk w
         JOIN clear c ON c.thread_name = w.thread_name AND c.taker = w.at
         WHERE c.giver <> w.user_id),
ends AS (SELECT w.thread_name, w.user_id, arg_max(w.at, w.n) AS last, max(w.n) AS n, min(w.at) AS least,
                arg_min(w.n, w.at) AS to_least FROM walk w GROUP BY 1, 2),
placed AS (SELECT e.*, c.giver IS NOT NULL AS ring FROM ends e
           LEFT JOIN clear c ON c.thread_name = e.thread_name AND c.taker = e.last),
named AS (SELECT thread_name, user_id, ring, CASE WHEN ring THEN least ELSE last END AS chain_id,
                 CASE WHEN ring THEN to_least ELSE n END + 1 AS position FROM placed)
SELECT n.thread_name, n.user_id, p.username, chain_id, position,
       count(*) OVER (PARTITION BY n.thread_name, chain_id) AS length, ring
FROM named n JOIN participants p ON p.thread_name = n.thread_name AND p.user_id = n.user_id
"""
