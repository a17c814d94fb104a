"""Checks a database would enforce, and a quarantine for unparseable input.

Keys and references are checked with aggregations and anti joins over the
whole tables; each check reduces to one row per distinct violation, so the
result stays small however large the tables are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.parse import parse_page_posts

# Declared keys of the stored tables.
KEYS = {
    "forum_threads": ["name"],
    "forum_posts": ["id"],
    "forum_likes": ["post_id", "user_id"],
    "forum_users": ["id"],
    "participants": ["thread_name", "user_id"],
}

# Declared references: (table, column) -> (referenced table, column).
REFERENCES = {
    ("forum_posts", "user_id"): ("forum_users", "id"),
    ("forum_posts", "thread_name"): ("forum_threads", "name"),
    ("forum_likes", "post_id"): ("forum_posts", "id"),
    ("forum_likes", "user_id"): ("forum_users", "id"),
    ("participants", "user_id"): ("forum_users", "id"),
    ("participants", "thread_name"): ("forum_threads", "name"),
}


def _violation(df: DataFrame, tbl: str, col: str, kind: str, value) -> DataFrame:
    return (df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"),
                    F.lit(kind).alias("kind"), F.col("value").cast("string"), "rows"))


def conform_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct violation: a null key column (``null_key``), a
    key value on several rows (``duplicate_key``, value joined with
    ``|``), or a non-null reference without a match (``dangling``)."""
    parts = []
    for tbl, key in KEYS.items():
        df = tables[tbl]
        for k in key:
            parts.append(_violation(df.where(F.col(k).isNull()), tbl, k, "null_key",
                                    F.lit(None).cast("string")))
        full = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        dup = (full.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > 1)
               .select(F.lit(tbl).alias("tbl"), F.lit(",".join(key)).alias("col"),
                       F.lit("duplicate_key").alias("kind"),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("value"),
                       "rows"))
        parts.append(dup)
    for (tbl, col), (rtbl, rcol) in REFERENCES.items():
        refs = tables[tbl].where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
        known = tables[rtbl].select(F.col(rcol).alias("v"))
        parts.append(_violation(refs.join(known, "v", "left_anti"), tbl, col, "dangling",
                                F.col("v")))
    return reduce(DataFrame.unionByName, parts)


CONFORM_TABLES_SQL = """
SELECT 'forum_threads' AS tbl, 'name' AS col, 'null_key' AS kind, NULL AS value, count(*) AS rows
  FROM forum_threads WHERE name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forum_posts', 'id', 'null_key', NULL, count(*) FROM forum_posts WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forum_likes', 'post_id', 'null_key', NULL, count(*) FROM forum_likes WHERE post_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forum_likes', 'user_id', 'null_key', NULL, count(*) FROM forum_likes WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forum_users', 'id', 'null_key', NULL, count(*) FROM forum_users WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'participants', 'thread_name', 'null_key', NULL, count(*) FROM participants WHERE thread_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'participants', 'user_id', 'null_key', NULL, count(*) FROM participants WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forum_threads', 'name', 'duplicate_key', name, count(*) FROM forum_threads WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'forum_posts', 'id', 'duplicate_key', CAST(id AS VARCHAR), count(*) FROM forum_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'forum_likes', 'post_id,user_id', 'duplicate_key', CAST(post_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*)
  FROM forum_likes WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY post_id, user_id HAVING count(*) > 1
UNION ALL SELECT 'forum_users', 'id', 'duplicate_key', CAST(id AS VARCHAR), count(*) FROM forum_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'participants', 'thread_name,user_id', 'duplicate_key', thread_name || '|' || CAST(user_id AS VARCHAR), count(*)
  FROM participants WHERE thread_name IS NOT NULL AND user_id IS NOT NULL GROUP BY thread_name, user_id HAVING count(*) > 1
UNION ALL SELECT 'forum_posts', 'user_id', 'dangling', CAST(user_id AS VARCHAR), count(*) FROM forum_posts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'forum_posts', 'thread_name', 'dangling', thread_name, count(*) FROM forum_posts
  WHERE thread_name IS NOT NULL AND thread_name NOT IN (SELECT name FROM forum_threads WHERE name IS NOT NULL) GROUP BY thread_name
UNION ALL SELECT 'forum_likes', 'post_id', 'dangling', CAST(post_id AS VARCHAR), count(*) FROM forum_likes
  WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM forum_posts WHERE id IS NOT NULL) GROUP BY post_id
UNION ALL SELECT 'forum_likes', 'user_id', 'dangling', CAST(user_id AS VARCHAR), count(*) FROM forum_likes
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'participants', 'user_id', 'dangling', CAST(user_id AS VARCHAR), count(*) FROM participants
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'participants', 'thread_name', 'dangling', thread_name, count(*) FROM participants
  WHERE thread_name IS NOT NULL AND thread_name NOT IN (SELECT name FROM forum_threads WHERE name IS NOT NULL) GROUP BY thread_name
"""


AUDITED = ("thread_name", "num", "user_id", "username", "timestamp")


def audit_posts(posts: DataFrame, shown: DataFrame, best: DataFrame) -> DataFrame:
    """Differences between the posts store and the latest stored pages.

    ``shown`` has every post on a kept page (``src_name``, ``src_number``,
    ``id``) and ``best`` one parsed post per id.  One row per column that
    differs; ``id`` stands for posts that are not stored, and for stored
    posts gone from a page that should show them, because their id lies
    between those of two of its posts.
    """
    def text(c: str) -> Column:
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c.endswith("timestamp") else F.col(c).cast("string")

    new = best.select("id", *[F.col(c).alias(f"page_{c}") for c in AUDITED], F.lit(True).alias("on_page"))
    both = posts.select("id", *AUDITED, F.lit(True).alias("in_store")).join(new, "id", "right")
    missing = F.col("in_store").isNull()
    checks = [F.when(missing, F.struct(F.lit("id").alias("col"), F.lit(None).cast("string").alias("stored"),
                                       text("id").alias("shown")))]
    checks += [F.when(~missing & ~F.col(c).eqNullSafe(F.col(f"page_{c}")),
                      F.struct(F.lit(c).alias("col"), text(c).alias("stored"), text(f"page_{c}").alias("shown")))
               for c in AUDITED]
    differ = (both.withColumn("d", F.explode(F.array_compact(F.array(*checks))))
              .select("id", "d.col", F.coalesce("thread_name", "page_thread_name").alias("thread_name"),
                      "d.stored", "d.shown"))
    gone = covered(posts.join(best, "id", "left_anti"), shown).select(
        "id", F.lit("id").alias("col"), "thread_name", text("id").alias("stored"),
        F.lit(None).cast("string").alias("shown"))
    return differ.unionByName(gone)


def covered(posts: DataFrame, shown: DataFrame) -> DataFrame:
    """Posts whose id lies within the ids of one page of their thread.

    Each page is filed under the one or two blocks that hold its ids, of
    the smallest power of two as wide as the page; posts look into their
    block of every width in use.  So they meet by equal keys, and a long
    thread is spread over many of them.
    """
    pages = (shown.groupBy(F.col("src_name").alias("thread_name"), "src_number")
             .agg(F.min("id").alias("low"), F.max("id").alias("high"))
             .withColumn("bits", F.when(F.col("low") == F.col("high"), 0)
                         .otherwise(F.length(F.bin(F.col("high") - F.col("low"))))))
    blocks = pages.withColumn("block", F.explode(F.expr(
        "array_distinct(array(shiftright(low, bits), shiftright(high, bits)))")))
    # At most 64 widths, whatever the number of pages.
    widths = [r[0] for r in pages.select("bits").distinct().collect()]
    looks = (posts.select("id", "thread_name", F.explode(F.lit(widths or [0])).alias("bits"))
             .withColumn("block", F.expr("shiftright(id, bits)")))
    return (looks.join(blocks, ["thread_name", "bits", "block"])
            .where(F.col("id").between(F.col("low"), F.col("high")))
            .select("id", "thread_name").distinct())


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Snapshots and posts that cannot be parsed, each with a reason.

    Snapshots with no html (``no_html``) or no message list (``no_posts``),
    and posts whose permalink time is missing or not a valid
    ``MMM d, yyyy at h:mm AM/PM`` (``bad_time``).  Page 0 is a template and
    is not checked.  One scan and one parse of each page: page-level rows
    and the page's posts travel together through an outer explode.
    """
    snaps = pages.where(F.col("number") >= 1).select("url", "fetched_at", "html")
    parsed = parse_page_posts(snaps, ["time_abbr", "time_title"], ["url", "fetched_at"], with_html=False)
    rows = parsed.select(
        "url", "fetched_at", F.col("has_list").isNull().alias("no_html"),
        F.coalesce("has_list", F.lit(False)).alias("has_list"), F.explode_outer("posts").alias("e"))
    times = rows.select("url", "fetched_at", "no_html", "has_list",
                        F.col("e.id_text").try_cast("bigint").alias("post_id"), F.col("e.p").alias("p"))
    bad_time = (F.col("p").isNotNull()
                & C.forum_time(F.coalesce("p.time_abbr", "p.time_title")).isNull())
    note = (F.when(F.col("no_html"), F.lit("no_html"))
            .when(~F.col("has_list"), F.lit("no_posts"))
            .when(bad_time, F.lit("bad_time")))
    page_level = F.col("no_html") | ~F.col("has_list")
    return (times.select(F.when(~page_level, F.col("post_id")).alias("post_id"), "url",
                         note.alias("notes"), "fetched_at")
            .where(F.col("notes").isNotNull()))