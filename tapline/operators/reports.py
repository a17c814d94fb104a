"""Reports over the parsed tables: participation, tenure, senders, likes.

All are declarative DataFrame plans.  Likes — the largest table — are
joined once to a narrow projection of posts and aggregated with partial
(map-side) aggregation, so a hot author or liker is reduced to one row per
partition before any shuffle.  Each report's SQL beside it states the same
result in DuckDB's dialect over tables registered under their stored names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def int_percent(num: Column, den: Column) -> Column:
    """``num * 100`` divided by ``den``, truncated toward zero; 0 if ``den``
    is 0.  Negative results stay negative."""
    return F.when(den == 0, F.lit(0).cast("bigint")).otherwise(
        ((num * 100) / den).cast("bigint"))


def liked_posts(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Each like with the liked post's thread, author and gif flag.

    (post_id, user_id) is the key of ``likes``, so nothing repeats.
    """
    p = posts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("post_id"), "thread_name",
        F.col("user_id").alias("author"), (F.col("gifs") > 0).alias("gif"))
    l = likes.where(F.col("post_id").isNotNull()).select(
        "post_id", F.col("user_id").alias("liker"))
    return l.join(p, "post_id")


def likes_received(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per thread and author: likes on their posts, and those on posts
    with gifs.  Guest posts (no author id) are left out."""
    return (liked_posts(posts, likes).where(F.col("author").isNotNull())
            .groupBy("thread_name", F.col("author").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("likes_rec"),
                 F.count_if("gif").alias("likes_from_gifs")))


LIKES_RECEIVED_SQL = """
SELECT p.thread_name, p.user_id, count(*) AS likes_rec,
       count(*) FILTER (WHERE p.gifs > 0) AS likes_from_gifs
FROM (SELECT DISTINCT post_id, user_id FROM forum_likes WHERE post_id IS NOT NULL) l
JOIN forum_posts p ON p.id = l.post_id
WHERE p.user_id IS NOT NULL
GROUP BY 1, 2
"""


def likes_given(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per thread and member: likes they gave to the thread's posts."""
    return (liked_posts(posts, likes).where(F.col("liker").isNotNull())
            .groupBy("thread_name", F.col("liker").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("likes_given")))


LIKES_GIVEN_SQL = """
SELECT p.thread_name, l.user_id, count(*) AS likes_given
FROM (SELECT DISTINCT post_id, user_id FROM forum_likes
      WHERE post_id IS NOT NULL AND user_id IS NOT NULL) l
JOIN forum_posts p ON p.id = l.post_id
GROUP BY 1, 2
"""


def like_roles(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per thread and user: likes received, those on gif posts, likes given.

    Each like yields two rows, one for the post's author and one for the
    liker, so a single aggregation (partial on the map side, then one
    shuffle of per-partition sums) produces all three counts from one scan
    and one join of the likes.
    """
    role = "r"
    lp = liked_posts(posts, likes)
    rows = lp.select("thread_name", F.explode(F.array(
        F.struct(F.col("author").alias("user_id"), F.lit(1).alias("rec"),
                 F.col("gif").cast("int").alias("grec"), F.lit(0).alias("given")),
        F.struct(F.col("liker").alias("user_id"), F.lit(0).alias("rec"),
                 F.lit(0).alias("grec"), F.lit(1).alias("given")))).alias(role))
    return (rows.where(F.col(f"{role}.user_id").isNotNull())
            .groupBy("thread_name", F.col(f"{role}.user_id").alias("user_id"))
            .agg(F.sum(f"{role}.rec").cast("bigint").alias("likes_rec"),
                 F.sum(f"{role}.grec").cast("bigint").alias("likes_from_gifs"),
                 F.sum(f"{role}.given").cast("bigint").alias("likes_given")))


def liked_per_thread(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Number of distinct posts of each thread with at least one like.

    A semi join against the liked post ids (de-duplicated map-side before
    the shuffle) keeps each post once, then one row per thread remains.
    """
    ids = likes.where(F.col("post_id").isNotNull()).select(F.col("post_id").alias("id")).distinct()
    return (posts.select("id", "thread_name").join(ids, "id", "left_semi")
            .groupBy("thread_name").agg(F.count(F.lit(1)).alias("liked")))


LIKED_POSTS_SQL = """
SELECT thread_name, count(*) AS liked FROM forum_posts
WHERE id IN (SELECT post_id FROM forum_likes WHERE post_id IS NOT NULL)
GROUP BY 1
"""


def post_activity(posts: DataFrame) -> DataFrame:
    """Per thread and known author: posts, media sums, distinct pages, last
    post time and the name on the highest-id post.

    Two grouping levels, page then user, count distinct pages without the
    row expansion a distinct aggregate would add; both levels aggregate
    partially before shuffling, so a prolific author is reduced per task.
    """
    per_page = (posts.where(F.col("user_id").isNotNull())
                .groupBy("thread_name", "user_id", "thread_page")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("gifs").alias("gifs"),
                     F.sum("pics").alias("pics"), F.sum("other_media").alias("media"),
                     F.max("timestamp").alias("last_ts"),
                     F.max(F.struct("id", "username")).alias("top")))
    return (per_page.groupBy("thread_name", "user_id")
            .agg(F.sum("n").cast("bigint").alias("post_count"),
                 F.sum("gifs").cast("bigint").alias("gifs"),
                 F.sum("pics").cast("bigint").alias("pics"),
                 F.sum("media").cast("bigint").alias("media"),
                 F.count("thread_page").cast("bigint").alias("pages"),
                 F.max("last_ts").alias("last_ts"),
                 F.max("top").getField("username").alias("post_name")))


POST_ACTIVITY_SQL = """
SELECT thread_name, user_id, count(*) AS post_count, CAST(sum(gifs) AS BIGINT) AS gifs,
       CAST(sum(pics) AS BIGINT) AS pics, CAST(sum(other_media) AS BIGINT) AS media,
       count(DISTINCT thread_page) AS pages, max(timestamp) AS last_ts,
       arg_max(username, id) AS post_name
FROM forum_posts WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def label_participants(posts: DataFrame, participants: DataFrame) -> DataFrame:
    """Each member who posted in a thread, marked enrolled in that round or
    not: the distinct (thread, author) pairs left-joined to the rosters."""
    posters = (posts.where(F.col("user_id").isNotNull())
               .select("thread_name", "user_id").distinct())
    enrolled = participants.select("thread_name", "user_id", F.lit(True).alias("e"))
    return (posters.join(enrolled, ["thread_name", "user_id"], "left")
            .select("thread_name", "user_id",
                    F.coalesce("e", F.lit(False)).alias("participant")))


LABEL_PARTICIPANTS_SQL = """
SELECT DISTINCT p.thread_name, p.user_id,
       EXISTS (SELECT 1 FROM participants b WHERE b.thread_name = p.thread_name
               AND b.user_id = p.user_id) AS participant
FROM forum_posts p WHERE p.user_id IS NOT NULL
"""


def participation_stats(users: DataFrame, posts: DataFrame, likes: DataFrame,
                        participants: DataFrame, threads: list[str] | None = None) -> DataFrame:
    """Per thread and poster: likes given and received, media, pages, last
    post, and two integer ratios.

    * gif_like_pct = likes on the user's gif posts * 100 div likes received.
    * like_rate_pct = likes given * 100 div (thread's liked posts - user's
      posts); it may be negative or above 100.
    Both are 0 for a zero divisor.  Only users with a post in the thread
    appear; the name is the member name, else the name on their latest post.

    Every input is reduced to one row per (thread, user) or per thread
    before the joins, so the joins only meet small aggregated tables.
    ``threads`` limits the report to those rounds; the filter reaches the
    posts and rosters scans, and likes only meet the kept posts.
    """
    if threads is not None:
        posts = posts.where(F.col("thread_name").isin(list(threads)))
        participants = participants.where(F.col("thread_name").isin(list(threads)))
    keys = ["thread_name", "user_id"]
    standings = post_activity(posts).join(like_roles(posts, likes), keys, "left")
    return report_rows(standings, liked_per_thread(posts, likes), users, participants)


def report_rows(standings: DataFrame, liked: DataFrame, users: DataFrame, participants: DataFrame) -> DataFrame:
    """The participation report from its parts: per thread and poster the
    columns of :func:`post_activity` and :func:`like_roles`, and per thread
    those of :func:`liked_per_thread`."""
    names = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("username").alias("member_name"))
    # A (thread, user) pair is enrolled at most once, so this join keeps rows.
    enrolled = participants.select("thread_name", "user_id", F.lit(True).alias("participant"))
    j = (standings.join(liked, "thread_name", "left").join(names, "user_id", "left")
         .join(enrolled, ["thread_name", "user_id"], "left"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    likes_rec, from_gifs, likes_given = z("likes_rec"), z("likes_from_gifs"), z("likes_given")
    return j.select(
        "thread_name", "user_id",
        F.coalesce("member_name", "post_name").alias("username"),
        int_percent(from_gifs, likes_rec).alias("gif_like_pct"),
        int_percent(likes_given, z("liked") - F.col("post_count")).alias("like_rate_pct"),
        likes_given.alias("likes_given"), likes_rec.alias("likes_rec"),
        from_gifs.alias("likes_from_gifs"), "post_count", "gifs", "pics", "media", "pages",
        F.date_format("last_ts", "yyyy-MM-dd HH:mm").alias("last_post"),
        F.coalesce("participant", F.lit(False)).alias("participant"))


PARTICIPATION_STATS_SQL = """
WITH l AS (SELECT DISTINCT post_id, user_id FROM forum_likes),
lp AS (SELECT p.thread_name, p.user_id AS author, l.user_id AS liker, l.post_id, p.gifs
       FROM l JOIN forum_posts p ON p.id = l.post_id),
rec AS (SELECT thread_name, author AS user_id, count(*) AS likes_rec,
               count(*) FILTER (WHERE gifs > 0) AS likes_from_gifs
        FROM lp GROUP BY 1, 2),
given AS (SELECT thread_name, liker AS user_id, count(*) AS likes_given FROM lp GROUP BY 1, 2),
liked AS (SELECT thread_name, count(DISTINCT post_id) AS liked FROM lp GROUP BY 1),
act AS (SELECT thread_name, user_id, count(DISTINCT id) AS post_count,
               sum(gifs) AS gifs, sum(pics) AS pics, sum(other_media) AS media,
               count(DISTINCT thread_page) AS pages, max(timestamp) AS last_ts,
               arg_max(username, id) AS post_name
        FROM forum_posts WHERE user_id IS NOT NULL GROUP BY 1, 2),
part AS (SELECT DISTINCT thread_name, user_id FROM participants),
usr AS (SELECT id, max(username) AS username FROM forum_users GROUP BY 1),
j AS (SELECT a.*, coalesce(r.likes_rec, 0) AS likes_rec,
             coalesce(r.likes_from_gifs, 0) AS likes_from_gifs,
             coalesce(g.likes_given, 0) AS likes_given, coalesce(k.liked, 0) AS liked,
             coalesce(u.username, a.post_name) AS uname, pt.user_id IS NOT NULL AS participant
      FROM act a
      LEFT JOIN rec r ON r.thread_name = a.thread_name AND r.user_id = a.user_id
      LEFT JOIN given g ON g.thread_name = a.thread_name AND g.user_id = a.user_id
      LEFT JOIN liked k ON k.thread_name = a.thread_name
      LEFT JOIN usr u ON u.id = a.user_id
      LEFT JOIN part pt ON pt.thread_name = a.thread_name AND pt.user_id = a.user_id)
SELECT thread_name, user_id, uname AS username,
       CAST(CASE WHEN likes_rec = 0 THEN 0
                 ELSE (likes_from_gifs * 100) // likes_rec END AS BIGINT) AS gif_like_pct,
       CAST(CASE WHEN liked - post_count = 0 THEN 0
                 ELSE (likes_given * 100) // (liked - post_count) END AS BIGINT) AS like_rate_pct,
       CAST(likes_given AS BIGINT) AS likes_given, CAST(likes_rec AS BIGINT) AS likes_rec,
       CAST(likes_from_gifs AS BIGINT) AS likes_from_gifs,
       CAST(post_count AS BIGINT) AS post_count, CAST(gifs AS BIGINT) AS gifs,
       CAST(pics AS BIGINT) AS pics, CAST(media AS BIGINT) AS media,
       CAST(pages AS BIGINT) AS pages, strftime(last_ts, '%Y-%m-%d %H:%M') AS last_post,
       participant
FROM j
ORDER BY thread_name, like_rate_pct DESC, gif_like_pct, username
"""


def report_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per thread, member and column whose values differ between two
    participation reports, names aside; a member missing from a report has
    null values there."""
    keys = ["thread_name", "user_id"]
    figures = [c for c in before.columns if c not in (*keys, "username")]

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias(name)) for c in figures])).alias("f")).select(*keys, "f.*")

    return (side(before, "before").join(side(after, "after"), [*keys, "col"], "full_outer")
            .where(~F.col("before").eqNullSafe(F.col("after"))))


def latest_round(participants: DataFrame) -> DataFrame:
    """The greatest thread name among participants, in binary string order."""
    return participants.agg(F.max("thread_name").alias("thread_name"))


LATEST_ROUND_SQL = "SELECT max(thread_name) AS thread_name FROM participants"


def tenure(participants: DataFrame, users: DataFrame) -> DataFrame:
    """Rounds joined per member, with first and latest round by name order.

    Names compare as binary strings, so ``Fest18`` sorts before ``SSF07``.
    A member is enrolled in a round at most once, so counting rows counts
    rounds without a distinct aggregation's extra shuffle.
    """
    per_user = (participants.groupBy("user_id")
                .agg(F.count("thread_name").alias("rounds"),
                     F.min("thread_name").alias("first_round"),
                     F.max("thread_name").alias("latest_round")))
    # Member ids are unique, so the names join needs no aggregation first.
    names = users.select(F.col("id").alias("user_id"), "username")
    return (per_user.join(names, "user_id")
            .select("user_id", "username", "rounds", "first_round", "latest_round"))


TENURE_SQL = """
WITH d AS (SELECT user_id, count(DISTINCT thread_name) AS rounds,
                  min(thread_name) AS first_round, max(thread_name) AS latest_round
           FROM participants GROUP BY 1)
SELECT d.user_id, max(u.username) AS username, CAST(rounds AS BIGINT) AS rounds,
       first_round, latest_round
FROM d JOIN forum_users u ON u.id = d.user_id
GROUP BY d.user_id, rounds, first_round, latest_round
ORDER BY rounds DESC, username
"""


def possible_senders(participants: DataFrame, users: DataFrame,
                     posts: DataFrame) -> DataFrame:
    """Participants not yet ruled out as the analyst's sender, per thread,
    with their post count and last post there.  Participants who never
    posted in the thread, or are not members, drop out."""
    # A (thread, user) pair is enrolled once and post ids are unique, so no
    # de-duplication (and no shuffle for it) is needed before counting.
    open_ = (participants.where(F.col("my_sender").isNull())
             .select("thread_name", "user_id"))
    act = (posts.where(F.col("user_id").isNotNull()).groupBy("thread_name", "user_id")
           .agg(F.count("id").alias("post_count"),
                F.max("timestamp").alias("last_post")))
    members = users.select(F.col("id").alias("user_id"), "username", "location")
    return (open_.join(act, ["thread_name", "user_id"]).join(members, "user_id")
            .select("thread_name", "user_id", "username", "location",
                    F.col("post_count").cast("bigint").alias("post_count"), "last_post"))


POSSIBLE_SENDERS_SQL = """
SELECT b.thread_name, b.user_id, u.username, u.location,
       CAST(count(DISTINCT p.id) AS BIGINT) AS post_count, max(p.timestamp) AS last_post
FROM (SELECT DISTINCT thread_name, user_id FROM participants WHERE my_sender IS NULL) b
JOIN forum_users u ON u.id = b.user_id
JOIN forum_posts p ON p.user_id = b.user_id AND p.thread_name = b.thread_name
GROUP BY b.thread_name, b.user_id, u.id, u.username, u.location
"""

# Reference time of the like-age report and the like refresh.
AS_OF = dt.datetime(2019, 6, 1)


def last_like(posts: DataFrame, likes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per thread: the highest liked post id, its newest like, and that
    like's age in days at ``as_of`` (2 decimals, half up).

    Likes are first reduced to one row per post (newest time), then joined
    to posts and reduced per thread with ``max_by`` — two partial
    aggregations, no window.
    """
    per_post = likes.groupBy("post_id").agg(F.max("timestamp").alias("last_like"))
    p = posts.select(F.col("id").alias("post_id"), "thread_name")
    top = (per_post.join(p, "post_id").groupBy("thread_name")
           .agg(F.max_by(F.struct("post_id", "last_like"), "post_id").alias("t")))
    us = F.timestamp_diff("MICROSECOND", F.col("t.last_like"),
                          F.lit(as_of).cast("timestamp_ntz"))
    return (top.select("thread_name", F.col("t.post_id").alias("post_id"),
                       F.col("t.last_like").alias("last_like"), us.alias("us"))
            .select("thread_name", "post_id", "last_like",
                    _days_half_up(F.col("us")).alias("age_days")))


def _days_half_up(us: Column) -> Column:
    """Microseconds as days rounded half up (away from zero) to 2 decimals,
    in exact integer arithmetic."""
    day, half = 86_400_000_000, 43_200_000_000
    pos = F.floor((us * 100 + half).cast("decimal(38,0)") / F.lit(day))
    neg = -F.floor((-us * 100 + half).cast("decimal(38,0)") / F.lit(day))
    return (F.when(us >= 0, pos).otherwise(neg).cast("bigint") / 100).cast("double")


LAST_LIKE_SQL = """
WITH pp AS (SELECT l.post_id, p.thread_name, max(l.timestamp) AS last_like
            FROM forum_likes l JOIN forum_posts p ON p.id = l.post_id GROUP BY 1, 2),
top AS (SELECT thread_name, max(post_id) AS post_id FROM pp GROUP BY 1)
SELECT thread_name, post_id, last_like,
       CASE WHEN us >= 0 THEN (us * 100 + 43200000000) // 86400000000
            ELSE -((-us * 100 + 43200000000) // 86400000000) END / 100.0 AS age_days
FROM (SELECT t.thread_name, t.post_id, pp.last_like,
             epoch_us(TIMESTAMP '2019-06-01 00:00:00') - epoch_us(pp.last_like) AS us
      FROM top t JOIN pp ON pp.post_id = t.post_id AND pp.thread_name = t.thread_name)
"""


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Frequency of each value of ``col`` (null is a value), sorted by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(col).asc_nulls_first())


VALUE_COUNTS_SQL = """
SELECT location, count(*) AS n FROM forum_users GROUP BY location ORDER BY location NULLS FIRST
"""


def haul_latency(participants: DataFrame, posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Per participant who named a haul post: the round's start date, the
    haul post's time and the days between them.

    A haul post that is not stored gives no row; a round missing from the
    catalog gives null start date and days.  Joins only: the participants
    with a haul meet the posts on the post id and the catalog on the name.
    """
    hauls = participants.where(F.col("haul_id").isNotNull()).select(
        "thread_name", "user_id", "haul_id")
    p = posts.select(F.col("id").alias("haul_id"), F.col("timestamp").alias("haul_time"))
    t = threads.select(F.col("name").alias("thread_name"), "start_date")
    j = hauls.join(p, "haul_id").join(t, "thread_name", "left")
    return j.select("thread_name", "user_id", "haul_id", "start_date", "haul_time",
                    F.datediff(F.to_date("haul_time"), F.col("start_date")).alias("days_to_haul"))


HAUL_LATENCY_SQL = """
SELECT b.thread_name, b.user_id, b.haul_id, t.start_date, p.timestamp AS haul_time,
       CAST(datediff('day', t.start_date, CAST(p.timestamp AS DATE)) AS INTEGER) AS days_to_haul
FROM participants b
JOIN forum_posts p ON p.id = b.haul_id
LEFT JOIN forum_threads t ON t.name = b.thread_name
WHERE b.haul_id IS NOT NULL
"""


def member_regions(users: DataFrame, region_map: DataFrame) -> DataFrame:
    """Region of each member: the stored region, else the region of the
    state their location names (``North Vale``) or abbreviates at the end
    (``Town, NV``); null when none applies.
    """
    by_state = (region_map.groupBy(F.lower("state").alias("loc_key"))
                .agg(F.min("region").alias("state_region")))
    by_abbrev = (region_map.groupBy(F.upper("abbrev").alias("abbrev_key"))
                 .agg(F.min("region").alias("abbrev_region")))
    loc = F.trim("location")
    u = users.select("id", "region", F.lower(loc).alias("loc_key"),
                     F.upper(F.regexp_extract(loc, r",\s*([A-Za-z]{2})$", 1)).alias("abbrev_key"))
    j = u.join(by_state, "loc_key", "left").join(by_abbrev, "abbrev_key", "left")
    return j.select("id", F.coalesce("region", "state_region", "abbrev_region").alias("region"))


def region_participation(participants: DataFrame, users: DataFrame,
                         region_map: DataFrame) -> DataFrame:
    """Participants of each round per region (null: region unknown, or the
    member is not in the users table)."""
    regions = member_regions(users, region_map).withColumnRenamed("id", "user_id")
    return (participants.select("thread_name", "user_id").join(regions, "user_id", "left")
            .groupBy("thread_name", "region").agg(F.count(F.lit(1)).alias("participants")))


REGION_PARTICIPATION_SQL = r"""
WITH st AS (SELECT lower(state) AS k, min(region) AS region FROM region_map GROUP BY 1),
ab AS (SELECT upper(abbrev) AS k, min(region) AS region FROM region_map GROUP BY 1),
u AS (SELECT id, region, trim(location) AS loc FROM forum_users),
r AS (SELECT u.id, coalesce(u.region, st.region, ab.region) AS region FROM u
      LEFT JOIN st ON st.k = lower(u.loc)
      LEFT JOIN ab ON ab.k = upper(regexp_extract(u.loc, ',\s*([A-Za-z]{2})$', 1)))
SELECT p.thread_name, r.region, count(*) AS participants
FROM participants p LEFT JOIN r ON r.id = p.user_id
GROUP BY 1, 2
"""


def daily_activity(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per thread and forum-clock day: posts, distinct posters and the likes
    those posts received (to date).

    Likes are reduced to one count per post before meeting the posts, and
    posters are counted with two grouping levels (day and poster, then
    day), so every step aggregates partially before its shuffle.  Posts
    without a time are left out.
    """
    # (post, user) is the likes table's key, so each row is one like.
    per_post = (likes.where(F.col("post_id").isNotNull())
                .groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("n_likes")))
    p = (posts.where(F.col("timestamp").isNotNull())
         .select("id", "thread_name", "user_id", F.to_date("timestamp").alias("day"))
         .join(per_post, "id", "left"))
    per_poster = (p.groupBy("thread_name", "day", "user_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.coalesce("n_likes", F.lit(0))).alias("l")))
    return (per_poster.groupBy("thread_name", "day")
            .agg(F.sum("n").cast("bigint").alias("posts"),
                 F.count("user_id").cast("bigint").alias("posters"),
                 F.sum("l").cast("bigint").alias("likes")))


DAILY_ACTIVITY_SQL = """
WITH l AS (SELECT post_id AS id, count(*) AS n_likes
           FROM (SELECT DISTINCT post_id, user_id FROM forum_likes WHERE post_id IS NOT NULL)
           GROUP BY 1)
SELECT p.thread_name, CAST(p.timestamp AS DATE) AS day, count(*) AS posts,
       count(DISTINCT p.user_id) AS posters, CAST(sum(coalesce(l.n_likes, 0)) AS BIGINT) AS likes
FROM forum_posts p LEFT JOIN l ON l.id = p.id
WHERE p.timestamp IS NOT NULL
GROUP BY 1, 2
"""
