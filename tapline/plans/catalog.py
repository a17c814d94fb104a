"""Catalog, fetch-planning and selection queries over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import catalog as K
from tapline.operators import contests as G
from tapline.operators import extract as X
from tapline.operators import selections as Q
from tapline.sources.tables import Store

# Root of the forum's public URLs.
FORUM_BASE = "https://forum.example.test/community/"


def canonicalize_thread_urls(spark: SparkSession, root: str) -> DataFrame:
    """Canonical base URL of every catalog thread."""
    return K.canonicalize_thread_urls(Store(spark, root).forum_threads)


def build_permalinks(spark: SparkSession, root: str) -> DataFrame:
    """Every post's permalink rebuilt from its thread's base URL."""
    s = Store(spark, root)
    return K.build_permalinks(s.forum_posts, s.forum_threads)


def extract_url_ids(spark: SparkSession, root: str) -> DataFrame:
    """Thread and post ids read out of each permalink."""
    return K.extract_url_ids(Store(spark, root).forum_posts)


def shorten_locations(spark: SparkSession, root: str) -> DataFrame:
    """Member locations shortened for digest cards."""
    return K.shorten_locations(Store(spark, root).forum_users)


def ongoing_threads(spark: SparkSession, root: str) -> DataFrame:
    """Threads still marked ongoing."""
    return K.ongoing_threads(Store(spark, root).forum_threads)


def missing_users(spark: SparkSession, root: str) -> DataFrame:
    """Liker and roster ids without a member record."""
    s = Store(spark, root)
    return K.missing_users(s.forum_likes, s.participants, s.forum_users)


def stale_threads(spark: SparkSession, root: str) -> DataFrame:
    """Threads whose fetched pages are ahead of the parsed posts."""
    s = Store(spark, root)
    return K.stale_threads(s.thread_pages, s.forum_posts)


def like_refresh_batch(spark: SparkSession, root: str) -> DataFrame:
    """Recent posts of ongoing rounds whose likes to fetch again."""
    s = Store(spark, root)
    return K.like_refresh_batch(s.forum_posts, s.forum_threads)


def fetch_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, the page where the next fetch starts."""
    return K.fetch_resume_points(Store(spark, root).thread_pages)


def parse_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, sync status and the first page to parse."""
    s = Store(spark, root)
    return K.parse_resume_points(s.thread_pages, s.forum_posts, s.forum_threads)


def register_threads(spark: SparkSession, root: str) -> DataFrame:
    """Catalog plus threads first seen on stored first pages."""
    s = Store(spark, root)
    return K.register_threads(s.forum_threads, s.thread_pages)


def plan_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Page URLs to fetch for every ongoing thread.

    Only the stored snapshots of each thread's resume page are parsed.
    """
    s = Store(spark, root)
    pages = s.thread_pages
    resume = K.fetch_resume_points(pages)
    wanted = resume.select("name", F.col("resume_page").alias("number"))
    index = X.index_pages(pages.join(wanted, ["name", "number"], "left_semi"))
    return K.plan_page_fetches(s.forum_threads, resume, index)


def plan_lookup_fetches(spark: SparkSession, root: str, base: str = FORUM_BASE) -> DataFrame:
    """Profile URLs for unknown users and like-page URLs for the refresh batch."""
    s = Store(spark, root)
    missing = K.missing_users(s.forum_likes, s.participants, s.forum_users)
    refresh = K.like_refresh_batch(s.forum_posts, s.forum_threads)
    return K.plan_lookup_fetches(missing, s.participants, refresh, base)


# DuckDB SQL of the lookup fetch plan at the default forum address.
PLAN_LOOKUP_FETCHES_SQL = f"""
WITH missing AS ({K.MISSING_USERS_SQL}),
refresh AS ({K.LIKE_REFRESH_BATCH_SQL}),
names AS (SELECT user_id, arg_max(username, thread_name) AS name FROM participants GROUP BY 1)
SELECT 'profile' AS kind, m.user_id AS ref,
       CASE WHEN n.name IS NOT NULL
            THEN '{FORUM_BASE}members/' || replace(lower(n.name), ' ', '-') || '.'
                 || CAST(m.user_id AS VARCHAR) || '/'
            ELSE '{FORUM_BASE}members/' || CAST(m.user_id AS VARCHAR) || '/' END AS url
FROM missing m LEFT JOIN names n USING (user_id)
UNION ALL
SELECT 'likes', id, '{FORUM_BASE}posts/' || CAST(id AS VARCHAR) || '/likes' FROM refresh
"""


def select_all_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored post with its markup, for the all-posts digest."""
    s = Store(spark, root)
    return Q.select_all_posts(s.forum_posts, s.post_html)


def select_known_hauls(spark: SparkSession, root: str) -> DataFrame:
    """Posts participants named as their haul."""
    s = Store(spark, root)
    return Q.select_known_hauls(s.forum_posts, s.post_html, s.participants)


def select_derived_hauls(spark: SparkSession, root: str) -> DataFrame:
    """Posts that look like hauls."""
    s = Store(spark, root)
    return Q.select_derived_hauls(s.forum_posts, s.post_html)


def select_candidate_hints(spark: SparkSession, root: str) -> DataFrame:
    """Hint posts by participants not yet ruled out as the asker's sender."""
    s = Store(spark, root)
    return Q.select_candidate_hints(s.forum_posts, s.post_html, s.participants)


# A sample user selection: posts of members who gave a hint in a round
# they joined, with the member's stored location.
HINT_POSTS_WITH_LOCATION_SQL = """
SELECT p.thread_name, p.id, h.html, p.username, p.timestamp, p.thread_page, u.location
FROM forum_posts p
JOIN post_html h ON h.id = p.id
JOIN participants b ON b.thread_name = p.thread_name AND b.user_id = p.user_id
LEFT JOIN forum_users u ON u.id = p.user_id
WHERE h.html IS NOT NULL AND p.hint = :hint
"""


def select_by_sql(spark: SparkSession, root: str, sql: str = HINT_POSTS_WITH_LOCATION_SQL,
                  args: dict | None = None) -> DataFrame:
    """A user-written SQL selection over the stored tables."""
    s = Store(spark, root)
    tables = {n: s.table(n) for n in ("forum_posts", "post_html", "participants",
                                      "forum_users")}
    return Q.select_by_sql(spark, sql, tables, args if args is not None else {"hint": 1})


def raffle_draw(spark: SparkSession, root: str) -> DataFrame:
    """Three reproducible winners per contest thread."""
    return G.draw_winners(G.raffle_entries(Store(spark, root).forum_posts))


def extract_guesses(spark: SparkSession, root: str) -> DataFrame:
    """Numeric contest guesses in every post's own text."""
    return G.extract_guesses(Store(spark, root).forum_posts)
