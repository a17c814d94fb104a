"""Thread catalog jobs: canonical URLs, permalinks, ids, resolution, sync.

The catalog holds one row per thread, so joins against it are left to
Catalyst: it broadcasts the catalog while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.reports import AS_OF

# Words that mark a gift-exchange round whose likes are worth refreshing.
REFRESH_ROUND_WORDS = ("ssf", "fest")

# Posts whose likes are fetched again in one refresh run, lowest ids first.
REFRESH_LIMIT = 1500

# Days of recent posts a refresh looks back over, cut to midnight.
REFRESH_DAYS = 30

# Posts per full thread page, a forum setting.
POSTS_PER_PAGE = 20


def canonicalize_thread_urls(threads: DataFrame) -> DataFrame:
    """Base URL of each catalog thread; invalid URLs give null and false."""
    base = C.canonical_thread_url("url")
    return threads.select("name", base.alias("base_url"),
                          base.isNotNull().alias("valid"))


CANONICALIZE_THREAD_URLS_SQL = """
SELECT name, base_url, base_url IS NOT NULL AS valid FROM (
  SELECT name, CASE WHEN regexp_matches(url, '/page-[0-9]+/?$')
                    THEN regexp_replace(url, '/page-[0-9]+/?$', '/')
                    WHEN url LIKE '%/' THEN url END AS base_url
  FROM forum_threads)
"""


def build_permalinks(posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Each post's permalink rebuilt from its thread's base URL."""
    base = canonicalize_thread_urls(threads).select(
        F.col("name").alias("thread_name"), "base_url")
    j = posts.select("id", "num", "thread_page", "thread_name").join(base, "thread_name", "left")
    b, pid = F.col("base_url"), F.col("id").cast("string")
    url = (F.when(F.col("num") == 1, b)
           .when(F.col("thread_page") == 1, F.concat(b, F.lit("#post-"), pid))
           .otherwise(F.concat(b, F.lit("page-"), F.col("thread_page").cast("string"),
                               F.lit("#post-"), pid)))
    return j.select("id", url.alias("url"))


BUILD_PERMALINKS_SQL = """
WITH b AS (SELECT name, CASE WHEN regexp_matches(url, '/page-[0-9]+/?$')
                             THEN regexp_replace(url, '/page-[0-9]+/?$', '/')
                             WHEN url LIKE '%/' THEN url END AS base_url FROM forum_threads)
SELECT p.id, CASE WHEN p.num = 1 THEN b.base_url
                  WHEN p.thread_page = 1 THEN b.base_url || '#post-' || CAST(p.id AS VARCHAR)
                  ELSE b.base_url || 'page-' || CAST(p.thread_page AS VARCHAR) || '#post-'
                       || CAST(p.id AS VARCHAR) END AS url
FROM forum_posts p LEFT JOIN b ON b.name = p.thread_name
"""


def extract_url_ids(posts: DataFrame) -> DataFrame:
    """Thread id and post id read back out of each post's permalink."""
    return posts.select("id", C.thread_id_from_url("url").alias("thread_id"),
                        C.post_ref("url").alias("post_ref"))


EXTRACT_URL_IDS_SQL = """
SELECT id,
  TRY_CAST(NULLIF(regexp_extract(url, 'threads/[^/]*\\.([0-9]+)/', 1), '') AS BIGINT) AS thread_id,
  TRY_CAST(NULLIF(regexp_extract(url, '#post-([0-9]+)', 1), '') AS BIGINT) AS post_ref
FROM forum_posts
"""


def shorten_locations(users: DataFrame, width: int = 18) -> DataFrame:
    """Member locations cut for digest cards (see ``columns.shorten_location``)."""
    return users.select("id", "location",
                        C.shorten_location("location", width).alias("short_location"))


SHORTEN_LOCATIONS_SQL = """
SELECT id, location,
  CASE WHEN location IS NULL THEN NULL
       WHEN length(location) <= 18 THEN location
       WHEN strpos(substr(location, 1, 19), ' ') > 0
            THEN regexp_extract(location, '(?s)^(.{0,18}) ', 1) || '...'
       ELSE substr(location, 1, 18) || '...' END AS short_location
FROM forum_users
"""


def ongoing_threads(threads: DataFrame) -> DataFrame:
    """Catalog threads marked ongoing (exactly ``Y``), by start date."""
    return (threads.where(F.col("ongoing") == "Y").select("name", "url", "start_date")
            .dropDuplicates(["name"]).orderBy("start_date", "name"))


ONGOING_THREADS_SQL = """
SELECT DISTINCT name, url, start_date FROM forum_threads WHERE ongoing = 'Y'
ORDER BY start_date, name
"""


def missing_users(likes: DataFrame, participants: DataFrame, users: DataFrame) -> DataFrame:
    """Liker and roster ids absent from the users table, each once.

    An anti join, not ``NOT IN``: a null id in either input can never hide a
    missing one.
    """
    refs = (likes.select("user_id").unionByName(participants.select("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())
    known = users.select(F.col("id").alias("user_id"))
    return refs.join(known, "user_id", "left_anti")


MISSING_USERS_SQL = """
SELECT DISTINCT r.user_id FROM (
  SELECT user_id FROM forum_likes UNION ALL SELECT user_id FROM participants) r
WHERE r.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM forum_users u WHERE u.id = r.user_id)
"""


def stale_threads(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Threads whose newest fetched post is ahead of the newest parsed one,
    including threads never parsed (a left join keeps them)."""
    fetched = pages.groupBy("name").agg(F.max("last_post_id").alias("fetched_max"))
    parsed = posts.groupBy(F.col("thread_name").alias("name")).agg(F.max("id").alias("parsed_max"))
    j = fetched.join(parsed, "name", "left")
    return j.where(F.col("fetched_max").isNotNull()
                   & (F.col("parsed_max").isNull()
                      | (F.col("fetched_max") > F.col("parsed_max"))))


STALE_THREADS_SQL = """
WITH f AS (SELECT name, max(last_post_id) AS fetched_max FROM thread_pages GROUP BY 1),
p AS (SELECT thread_name AS name, max(id) AS parsed_max FROM forum_posts GROUP BY 1)
SELECT f.name, f.fetched_max, p.parsed_max FROM f LEFT JOIN p ON p.name = f.name
WHERE f.fetched_max IS NOT NULL AND (p.parsed_max IS NULL OR f.fetched_max > p.parsed_max)
"""


def refresh_cutoff(as_of: dt.datetime = AS_OF, days: int = REFRESH_DAYS) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    d = (as_of - dt.timedelta(days=days)).date()
    return dt.datetime(d.year, d.month, d.day)


def like_refresh_batch(posts: DataFrame, threads: DataFrame, as_of: dt.datetime = AS_OF,
                       days: int = REFRESH_DAYS, limit: int = REFRESH_LIMIT,
                       from_post_id: int | None = None,
                       since: dt.datetime | None = None) -> DataFrame:
    """Recent posts of ongoing gift-exchange rounds whose likes to fetch again.

    Posts count from one of three starting points: ``from_post_id`` (that
    post and later ones), ``since`` (posts at or after that time), or, by
    default, ``days`` before ``as_of`` cut to midnight.  The limit is the
    feature: one refresh run fetches at most ``limit`` posts, lowest ids
    first.  Spark plans it as a top-k (``TakeOrderedAndProject``), each
    partition keeping only its own best ``limit`` rows.
    """
    lname = F.lower("name")
    words = None
    for w in REFRESH_ROUND_WORDS:
        cond = lname.contains(w)
        words = cond if words is None else words | cond
    rounds = threads.where((F.col("ongoing") == "Y") & words).select(
        F.col("name").alias("thread_name")).distinct()
    if from_post_id is not None:
        recent = posts.where(F.col("id") >= F.lit(from_post_id))
    else:
        start = since if since is not None else refresh_cutoff(as_of, days)
        recent = posts.where(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    return (recent.join(rounds, "thread_name", "left_semi")
            .select("id", "thread_name", "timestamp").orderBy("id").limit(limit))


LIKE_REFRESH_BATCH_SQL = """
SELECT id, thread_name, timestamp FROM forum_posts
WHERE timestamp >= TIMESTAMP '2019-05-02 00:00:00'
  AND thread_name IN (SELECT name FROM forum_threads WHERE ongoing = 'Y'
                      AND (lower(name) LIKE '%ssf%' OR lower(name) LIKE '%fest%'))
ORDER BY id LIMIT 1500
"""


def fetch_resume_points(pages: DataFrame) -> DataFrame:
    """Per thread, the stored page with the highest post number (ties to the
    later page); page 1 when no page reports a post number."""
    ok = (F.col("number") >= 1) & F.col("last_post_num").isNotNull()
    best = F.max_by(F.when(ok, F.struct("last_post_num", "number")),
                    F.when(ok, F.struct("last_post_num", "number")))
    agg = pages.groupBy("name").agg(best.alias("b"))
    return agg.select("name", F.coalesce("b.number", F.lit(1)).alias("resume_page"),
                      F.col("b.last_post_num").alias("last_post_num"))


FETCH_RESUME_POINTS_SQL = """
WITH c AS (SELECT name, last_post_num, number FROM thread_pages
           WHERE number >= 1 AND last_post_num IS NOT NULL),
b AS (SELECT name, arg_max(number, CAST(last_post_num AS BIGINT) * 1000000000 + number) AS resume_page,
             max(last_post_num) AS last_post_num FROM c GROUP BY 1)
SELECT n.name, coalesce(b.resume_page, 1) AS resume_page, b.last_post_num
FROM (SELECT DISTINCT name FROM thread_pages) n LEFT JOIN b ON b.name = n.name
"""


def parse_resume_points(pages: DataFrame, posts: DataFrame, threads: DataFrame,
                        per_page: int = POSTS_PER_PAGE) -> DataFrame:
    """Per catalog thread: sync status between fetched and parsed posts and
    the first page to parse.

    Tested in order: no fetched post id -> ``no_pages``; equal ids ->
    ``up_to_date``; nothing parsed -> ``new`` from page 1; fetched ahead ->
    ``behind`` from the last parsed post's page, or the next page when that
    post closed a full page; anything else -> ``inconsistent``.
    """
    fetched = pages.groupBy("name").agg(F.max("last_post_id").alias("fetched"))
    parsed = (posts.groupBy(F.col("thread_name").alias("name"))
              .agg(F.max_by(F.struct("id", "thread_page", "num"), "id").alias("p")))
    j = (threads.select("name").distinct().join(fetched, "name", "left")
         .join(parsed, "name", "left"))
    f, pid = F.col("fetched"), F.col("p.id")
    behind_start = F.col("p.thread_page") + F.when(F.col("p.num") % per_page == 0, 1).otherwise(0)
    status = (F.when(f.isNull(), "no_pages").when(f == pid, "up_to_date")
              .when(pid.isNull(), "new").when(f > pid, "behind").otherwise("inconsistent"))
    start = (F.when(f.isNull(), None).when(f == pid, None).when(pid.isNull(), 1)
             .when(f > pid, behind_start))
    return j.select("name", status.alias("status"), start.cast("int").alias("start_page"))


PARSE_RESUME_POINTS_SQL = """
WITH f AS (SELECT name, max(last_post_id) AS fetched FROM thread_pages GROUP BY 1),
p AS (SELECT thread_name AS name, max(id) AS pid, arg_max(thread_page, id) AS pg,
             arg_max(num, id) AS num FROM forum_posts GROUP BY 1),
j AS (SELECT t.name, f.fetched, p.pid, p.pg, p.num
      FROM (SELECT DISTINCT name FROM forum_threads) t
      LEFT JOIN f ON f.name = t.name LEFT JOIN p ON p.name = t.name)
SELECT name,
  CASE WHEN fetched IS NULL THEN 'no_pages' WHEN fetched = pid THEN 'up_to_date'
       WHEN pid IS NULL THEN 'new' WHEN fetched > pid THEN 'behind' ELSE 'inconsistent' END AS status,
  CAST(CASE WHEN fetched IS NULL THEN NULL WHEN fetched = pid THEN NULL
       WHEN pid IS NULL THEN 1
       WHEN fetched > pid THEN pg + CASE WHEN num % 20 = 0 THEN 1 ELSE 0 END END AS INTEGER) AS start_page
FROM j
"""


def resolve_threads(requests: DataFrame, threads: DataFrame, pages: DataFrame) -> DataFrame:
    """Match requested names (any case) or URLs to catalog threads.

    Written as two equi-joins and a union rather than one join on
    ``name OR url``, which Spark could only run as a nested loop.  The base
    URL is the smallest stored page URL of the thread, else the catalog URL.
    """
    req = requests.select("request").distinct()
    cat = threads.select("name", "url")
    by_name = req.join(cat.select(F.lower("name").alias("k"), "name"),
                       F.lower(req["request"]) == F.col("k")).select("request", "name")
    by_url = req.join(cat.select(F.col("url").alias("k"), "name"),
                      req["request"] == F.col("k")).select("request", "name")
    matched = by_name.unionByName(by_url).distinct()
    unmatched = req.join(matched, "request", "left_anti").select(
        "request", F.lit(None).cast("string").alias("name"))
    stored = (pages.where((F.col("number") >= 1) & F.col("html").isNotNull())
              .groupBy("name").agg(F.min("url").alias("page_url")))
    cat_url = threads.groupBy("name").agg(F.min("url").alias("cat_url"))
    out = (matched.join(stored, "name", "left").join(cat_url, "name", "left")
           .select("request", "name", F.coalesce("page_url", "cat_url").alias("base_url")))
    return out.unionByName(unmatched.withColumn("base_url", F.lit(None).cast("string")))


def register_threads(threads: DataFrame, pages: DataFrame) -> DataFrame:
    """Add threads seen on stored first pages to the catalog as ongoing.

    A candidate is added when neither its URL nor its name is in the catalog
    and its name is longer than two characters.
    """
    cand = (pages.where(F.col("number") == 1).select("name", "url").distinct()
            .where(F.char_length("name") > 2))
    cand = (cand.join(threads.select("url"), "url", "left_anti")
            .join(threads.select("name"), "name", "left_anti"))
    added = cand.select("name", C.thread_id_from_url("url").alias("id"), "url",
                        F.lit("Y").alias("ongoing"))
    return threads.select("name", "id", "url", "ongoing").unionByName(added)


REGISTER_THREADS_SQL = """
SELECT name, id, url, ongoing FROM forum_threads
UNION ALL
SELECT c.name,
       TRY_CAST(NULLIF(regexp_extract(c.url, 'threads/[^/]*\\.([0-9]+)/', 1), '') AS BIGINT),
       c.url, 'Y'
FROM (SELECT DISTINCT name, url FROM thread_pages WHERE number = 1) c
WHERE length(c.name) > 2
  AND NOT EXISTS (SELECT 1 FROM forum_threads t WHERE t.url = c.url)
  AND NOT EXISTS (SELECT 1 FROM forum_threads t WHERE t.name = c.name)
"""


def plan_page_fetches(threads: DataFrame, resume: DataFrame, index: DataFrame) -> DataFrame:
    """Page URLs to fetch for every ongoing thread with a valid base URL,
    from its resume page (fetched again) to its last known page.

    ``resume`` is :func:`fetch_resume_points`; ``index`` is
    ``index_pages`` of the snapshots of the resume pages.
    """
    base = canonicalize_thread_urls(threads.where(F.col("ongoing") == "Y")) \
        .where("valid").select("name", "base_url")
    r = base.join(resume.select("name", "resume_page"), "name", "left") \
        .withColumn("resume", F.coalesce("resume_page", F.lit(1)))
    last = (index.groupBy("name", "number")
            .agg(F.max_by("max_page", "fetched_at").alias("max_page")))
    j = r.join(last, (r["name"] == last["name"]) & (r["resume"] == last["number"]), "left") \
        .select(r["name"], "base_url", "resume", F.coalesce("max_page", F.lit(1)).alias("max_page"))
    pages = j.select("name", "base_url",
                     F.explode(F.sequence("resume", F.greatest("resume", "max_page"))).alias("page"))
    return pages.select("name", pages["page"].cast("int").alias("page"),
                        C.thread_page_url("base_url", "page").alias("url"))


def plan_lookup_fetches(missing: DataFrame, participants: DataFrame,
                        refresh: DataFrame, base: str) -> DataFrame:
    """Profile URLs for unknown users and like-page URLs for a refresh batch.

    A profile URL uses the user's roster name from their latest round when
    one is known (``members/slug.ID/``), else the bare id.
    """
    names = (participants.groupBy("user_id")
             .agg(F.max_by("username", "thread_name").alias("name")))
    prof = missing.join(names, "user_id", "left")
    uid = F.col("user_id").cast("string")
    purl = F.when(F.col("name").isNotNull(),
                  F.concat(F.lit(base + "members/"), C.member_slug("name"), F.lit("."), uid,
                           F.lit("/"))).otherwise(F.concat(F.lit(base + "members/"), uid, F.lit("/")))
    profiles = prof.select(F.lit("profile").alias("kind"), F.col("user_id").alias("ref"),
                           purl.alias("url"))
    likes = refresh.select(F.lit("likes").alias("kind"), F.col("id").alias("ref"),
                           F.concat(F.lit(base + "posts/"), F.col("id").cast("string"),
                                    F.lit("/likes")).alias("url"))
    return profiles.unionByName(likes)
