"""Who quotes whom: the reply graph of each thread, from quote back-links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.extract import parsed_posts
from tapline.operators.rewrite import QUOTE_LINK_RE


def quote_graph(posts: DataFrame, post_html: DataFrame) -> DataFrame:
    """Per thread, quoting member and quoted member: how many times the
    first quoted posts of the second.

    Only direct quotes count (a back-link inside one quote block, not a
    quote nested inside a quoted post).  The quoting member is read from
    the post's own author link, so the parsed posts meet the posts table
    in one join, on the quoted post's id, to find its author.  Quotes of
    posts that are not stored, and guest authors on either side, are left
    out.  Counting is a partial aggregation, so a member who quotes a lot
    is reduced per task before the shuffle.
    """
    parsed = parsed_posts(post_html, keep=["id", "thread_name"],
                          fields=["author_href", "quote_links"])
    links = (parsed.select("thread_name", C.member_id("p.author_href").alias("user_id"),
                           F.explode("p.quote_links").alias("q"))
             .where(F.col("q.depth") == 1)
             .select("thread_name", "user_id",
                     F.regexp_extract("q.href", QUOTE_LINK_RE, 1).try_cast("bigint").alias("qid"),
                     F.regexp_extract("q.href", QUOTE_LINK_RE, 2).try_cast("bigint")
                     .alias("qid2"))
             .where(F.col("user_id").isNotNull() & F.col("qid").isNotNull()
                    & (F.col("qid") == F.col("qid2"))))
    authors = posts.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("qid"), F.col("user_id").alias("quoted_user_id"))
    return (links.join(authors, "qid")
            .groupBy("thread_name", "user_id", "quoted_user_id")
            .agg(F.count(F.lit(1)).alias("quotes")))
