"""Post selections that feed the thread digests.

Each returns ``(thread_name, id, html, username, timestamp, thread_page)``
for posts present in both the posts table and ``post_html`` with markup;
digest order is by thread, then as documented per selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SELECTION_COLUMNS = ["thread_name", "id", "html", "username", "timestamp", "thread_page"]

# The analyst whose own posts never count as hints about their sender.
ASKER_ID = 456

# Fewest stored pictures that make a post look like a haul.
MIN_HAUL_PICS = 2

# Older ingestion wrote instagram embeds as this bare label.
INSTAGRAM_LABEL = "[instagram]"


def _with_html(posts: DataFrame, post_html: DataFrame) -> DataFrame:
    h = post_html.where(F.col("html").isNotNull()).select("id", "html")
    return posts.join(h, "id")


def select_all_posts(posts: DataFrame, post_html: DataFrame) -> DataFrame:
    """Every stored post with markup, ordered by id within its thread."""
    return _with_html(posts, post_html).select(*SELECTION_COLUMNS)


def select_known_hauls(posts: DataFrame, post_html: DataFrame,
                       participants: DataFrame) -> DataFrame:
    """Posts participants named as their haul; a post named twice appears
    twice, once per naming participant."""
    named = (participants.where(F.col("haul_id").isNotNull())
             .select("thread_name", F.col("user_id").alias("participant_id"),
                     F.col("haul_id").alias("id")).distinct())
    return (named.join(_with_html(posts, post_html), ["thread_name", "id"])
            .select("thread_name", "participant_id", *SELECTION_COLUMNS[1:]))


def instagram_lines(text) -> F.Column:
    """Occurrences of the bare instagram label on lines that are not quotes."""
    lines = F.filter(F.split(text, "\n"), lambda ln: ~ln.startswith("> "))
    per_line = F.transform(lines, lambda ln: (F.char_length(ln) - F.char_length(
        F.replace(ln, F.lit(INSTAGRAM_LABEL), F.lit("")))) / len(INSTAGRAM_LABEL))
    return F.aggregate(per_line, F.lit(0.0), lambda acc, x: acc + x)


def select_derived_hauls(posts: DataFrame, post_html: DataFrame,
                         min_pics: int = MIN_HAUL_PICS) -> DataFrame:
    """Posts that look like hauls: enough pictures, or two unquoted
    instagram labels."""
    cond = (F.coalesce(F.col("pics") >= min_pics, F.lit(False))
            | F.coalesce(instagram_lines(F.col("text")) >= 2, F.lit(False)))
    return _with_html(posts.where(cond), post_html).select(*SELECTION_COLUMNS)


def select_candidate_hints(posts: DataFrame, post_html: DataFrame, participants: DataFrame,
                           asker_id: int = ASKER_ID) -> DataFrame:
    """Hint posts by participants not yet ruled out as the asker's sender,
    ordered by username, then id."""
    open_ = participants.where(F.col("my_sender").isNull()).select("thread_name", "user_id")
    hints = posts.where((F.col("hint") == 1) & (F.col("user_id") != asker_id))
    return (_with_html(hints.join(open_, ["thread_name", "user_id"], "left_semi"), post_html)
            .select(*SELECTION_COLUMNS))


def standard_selections(posts: DataFrame, post_html: DataFrame, participants: DataFrame) -> DataFrame:
    """The four standard selections: ``selection``, ``thread_name``, ``id``,
    ``thread_page``, the sort key ``ord`` and ``markup``, a hash of the post's html."""
    def rows(name: str, df: DataFrame, by: Column) -> DataFrame:
        return df.select(F.lit(name).alias("selection"), "thread_name", "id", "thread_page",
                         F.struct(by.alias("k"), F.col("id").alias("id")).alias("ord"), F.xxhash64("html").alias("markup"))

    return reduce(DataFrame.unionByName, [
        rows("all_posts", select_all_posts(posts, post_html), F.lit("")),
        rows("known_hauls", select_known_hauls(posts, post_html, participants), F.lit("")),
        rows("derived_hauls", select_derived_hauls(posts, post_html), F.lit("")),
        rows("candidate_hints", select_candidate_hints(posts, post_html, participants), F.coalesce("username", F.lit("")))])


def select_by_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                  args: dict | None = None) -> DataFrame:
    """A user-written selection: ``tables`` become temporary views and the
    SQL runs with named parameters bound from ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


SELECT_ALL_POSTS_SQL = """
SELECT p.thread_name, p.id, h.html, p.username, p.timestamp, p.thread_page
FROM forum_posts p JOIN post_html h ON h.id = p.id WHERE h.html IS NOT NULL
"""

SELECT_KNOWN_HAULS_SQL = """
SELECT b.thread_name, b.participant_id, p.id, h.html, p.username, p.timestamp, p.thread_page
FROM (SELECT DISTINCT thread_name, user_id AS participant_id, haul_id FROM participants
      WHERE haul_id IS NOT NULL) b
JOIN forum_posts p ON p.id = b.haul_id AND p.thread_name = b.thread_name
JOIN post_html h ON h.id = p.id WHERE h.html IS NOT NULL
"""

SELECT_DERIVED_HAULS_SQL = """
SELECT p.thread_name, p.id, h.html, p.username, p.timestamp, p.thread_page
FROM forum_posts p JOIN post_html h ON h.id = p.id
WHERE h.html IS NOT NULL AND (coalesce(p.pics >= 2, false) OR coalesce((
  SELECT sum((length(l) - length(replace(l, '[instagram]', ''))) / 11)
  FROM (SELECT unnest(string_split(p.text, chr(10))) AS l) WHERE NOT starts_with(l, '> ')) >= 2, false))
"""

SELECT_CANDIDATE_HINTS_SQL = """
SELECT p.thread_name, p.id, h.html, p.username, p.timestamp, p.thread_page
FROM forum_posts p JOIN post_html h ON h.id = p.id
WHERE h.html IS NOT NULL AND p.hint = 1 AND p.user_id <> 456
  AND EXISTS (SELECT 1 FROM participants b WHERE b.thread_name = p.thread_name
              AND b.user_id = p.user_id AND b.my_sender IS NULL)
"""
