"""Signs of who sends to whom: names in hint posts, quotes and likes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.enrich import enrolled_members, has_hint_word
from tapline.operators.extract import parsed_posts
from tapline.operators.selections import ASKER_ID

# What a name is made of: letters, digits and the underscore.
WORD = r"\p{L}\p{Nd}_"


def _plain(text: Column) -> Column:
    """Lower case, each run of white space as one space, none at the ends."""
    return F.trim(F.lower(F.regexp_replace(text, r"(?U)\s+", " ")))


def hint_posts(posts: DataFrame, post_html: DataFrame, round_chat: DataFrame,
               participants: DataFrame) -> DataFrame:
    """Hint posts of the rounds and their side threads, parsed: own text with
    a hint word, by a member enrolled in the round."""
    rounds = posts.select("id", "thread_name", "user_id").join(post_html.select("id", "html"), "id")
    both = rounds.unionByName(round_chat.select("id", "thread_name", "user_id", "html"))
    by_member = both.join(enrolled_members(participants), ["thread_name", "user_id"], "left_semi")
    parsed = parsed_posts(by_member, keep=["id", "thread_name", "user_id"],
                          fields=["own_text", "untagged", "mentions", "mention_quoted"])
    return parsed.where(has_hint_word(F.col("p.own_text")))


def named_members(hints: DataFrame, participants: DataFrame) -> DataFrame:
    """Roster members whose whole name stands in the own text of a hint post,
    outside tags.

    Posts and names meet on the thread and the first word of the name, so a
    post is only compared with names it may hold; the full name is checked
    afterwards.  A name without any word meets every hint post of its
    thread.
    """
    names = participants.select("thread_name", F.col("user_id").alias("named_id"), "username",
                                _plain(F.col("username")).alias("name")).where(F.col("name") != "")
    names = names.withColumn("word", F.regexp_extract("name", f"[{WORD}]+", 0))
    texts = hints.select("id", "thread_name", F.col("user_id").alias("author_id"),
                         F.explode("p.untagged").alias("text"))
    texts = texts.withColumn("text", _plain(F.col("text"))).where(F.col("text") != "")
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split("text", f"[^{WORD}]+")))
    met = texts.withColumn("word", F.explode(words)).join(names, ["thread_name", "word"])
    quoted = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<![{WORD}])"), quoted, F.lit(f"(?![{WORD}])"))
    return (met.where(F.regexp_like("text", whole))
            .select(F.col("id").alias("post_id"), "thread_name", F.col("named_id").alias("user_id"),
                    "username", "author_id")
            .distinct())


def hint_names(posts: DataFrame, post_html: DataFrame, round_chat: DataFrame,
               participants: DataFrame) -> DataFrame:
    """One row per hint post and roster member named there without a tag."""
    hints = hint_posts(posts, post_html, round_chat, participants)
    return named_members(hints, participants).drop("author_id")


def sender_signs(posts: DataFrame, post_html: DataFrame, likes: DataFrame, participants: DataFrame,
                 hints: DataFrame, asker_id: int = ASKER_ID) -> DataFrame:
    """Per round, member without a known sender and other member without a
    known target: the second one's hints at, quotes of and likes for the first.

    Each post counts once per kind of sign.  Only pairs with a sign are
    formed: every sign starts from a post.  ``hints`` are :func:`hint_posts`.
    """
    tags = (hints.select("thread_name", "id", F.col("user_id").alias("candidate_id"),
                         F.explode(F.arrays_zip(F.col("p.mentions").alias("m"),
                                                F.col("p.mention_quoted").alias("quoted"))).alias("t"))
            .where(~F.col("t.quoted"))
            .select("thread_name", F.regexp_extract("t.m", r"^\s*(-?\d+)", 1).try_cast("bigint").alias("user_id"),
                    "candidate_id", "id"))
    names = named_members(hints, participants).select(
        "thread_name", "user_id", F.col("author_id").alias("candidate_id"), F.col("post_id").alias("id"))

    owners = posts.select("thread_name", "user_id", F.col("id").alias("target"))
    links = (parsed_posts(post_html, keep=["id"], fields=["quote_links"])
             .select("id", F.explode("p.quote_links").alias("q")).where(F.col("q.depth") == 1)
             .select("id", F.regexp_extract("q.href", r"#post-(\d+)$", 1).try_cast("bigint").alias("target")))
    quotes = (links.join(posts.select("id", "thread_name", F.col("user_id").alias("candidate_id")), "id")
              .join(owners, ["thread_name", "target"]))
    liked = (likes.select(F.col("post_id").alias("target"), F.col("user_id").alias("candidate_id"))
             .join(owners, "target").withColumn("id", F.col("target")))

    def kind(name: str, signs: DataFrame) -> DataFrame:
        return signs.select("thread_name", "user_id", "candidate_id", "id", F.lit(name).alias("kind"))

    signs = (kind("hints", tags).unionByName(kind("hints", names)).unionByName(kind("quotes", quotes))
             .unionByName(kind("likes", liked)).where(F.col("user_id") != F.col("candidate_id")))
    member = participants.select("thread_name", "user_id", "sender_id", "target_id", "my_sender")
    has_sender = member.select("thread_name", F.col("target_id").alias("user_id"))
    has_target = member.select("thread_name", F.col("sender_id").alias("user_id"))
    pair = ["thread_name", "user_id"]
    receivers = member.where(F.col("sender_id").isNull()).join(has_sender, pair, "left_anti").select(*pair)
    senders = (member.where(F.col("target_id").isNull()).join(has_target, pair, "left_anti")
               .select("thread_name", F.col("user_id").alias("candidate_id"), "my_sender"))
    open_signs = (signs.join(receivers, pair, "left_semi").join(senders, ["thread_name", "candidate_id"])
                  .where((F.col("user_id") != asker_id) | F.col("my_sender").isNull()))

    def count(name: str) -> Column:
        return F.count(F.when(F.col("kind") == name, 1)).alias(name)

    key = ["thread_name", "user_id", "candidate_id"]
    return (open_signs.select(*key, "id", "kind").distinct()
            .groupBy(*key).agg(count("hints"), count("quotes"), count("likes")))
