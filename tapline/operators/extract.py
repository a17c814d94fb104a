"""Extraction jobs: stored markup -> rows.

Each job takes DataFrames and returns a DataFrame.  The HTML is parsed once
per document by :mod:`tapline.operators.parse`; everything after that —
picking elements, typing, numbering, classifying — is native Spark over the
parsed arrays, so it stays in generated code and needs no shuffle unless a
job groups rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.parse import (parse_like_pages, parse_page_posts, parse_pages, parse_posts,
                                     parse_profiles)
from tapline.sources.tables import latest_snapshots

# Mention ids that never take a roster position: the forum's placeholder
# id and the forum's own announcement account.
IGNORED_ROSTER_IDS = (-1, 3611)

# Fewest mentions a post needs to count as a roster: more than eight.
MIN_ROSTER_MENTIONS = 9

# Embed providers whose frames show a picture or a gif rather than a video.
PICTURE_PROVIDERS = ("imgur", "instagram")

# Image links that point at the forum's own attachment store.
ATTACHMENT_PATH = "/community/attachments/"


def parsed_posts(post_html: DataFrame, keep: list[str] | None = None,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``post_html`` with markup, plus the parsed struct ``p`` with
    the ``fields`` asked for (default: all)."""
    keep = ["id", "thread_name"] if keep is None else keep
    return parse_posts(post_html.where(F.col("html").isNotNull()), keep=keep, fields=fields)


def _is_gif(url: Column) -> Column:
    return url.contains(".gif") | url.contains("-gif.")


# -- post panels --------------------------------------------------------

def strip_quotes(parsed: DataFrame) -> DataFrame:
    """Own text of each post: body without quotes (any depth) or signature."""
    return parsed.select("id", F.col("p.own_text").alias("own_text"))


def render_post_text(parsed: DataFrame) -> DataFrame:
    """Plain text of each post: quoted lines start with ``> `` (once per
    depth), ``<br>`` becomes a newline, "Click to expand..." labels are gone,
    and runs of blank lines are collapsed."""
    return parsed.select("id", C.collapse_blank_lines(F.col("p.quoted_text"))
                         .alias("text"))


def extract_authors(parsed: DataFrame) -> DataFrame:
    """One user sighting per post from its author panel.

    One ``dd`` is the join date; two are join date and location; any other
    count gives no date and no location.
    """
    n = F.size("p.panel")
    first = F.try_element_at("p.panel", F.lit(1))
    second = F.try_element_at("p.panel", F.lit(2))
    return parsed.select(
        F.col("id").alias("post_id"),
        C.member_id("p.author_href").alias("id"),
        F.col("p.author_name").alias("username"),
        F.when(n.isin(1, 2), C.forum_date(first)).alias("joindate"),
        F.when(n == 2, C.unicode_trim(second)).alias("location"))


def distinct_authors(sightings: DataFrame) -> DataFrame:
    """One row per distinct (id, username, joindate, location).

    Grouping treats nulls as equal and compares text exactly, so a renamed
    user keeps one row per name.  The aggregate is partial on the map side,
    so a prolific author costs one row per partition before the shuffle.
    """
    return (sightings.groupBy("id", "username", "joindate", "location")
            .agg(F.min("post_id").alias("first_post_id"),
                 F.count(F.lit(1)).alias("sightings")))


def normalize_dates(parsed: DataFrame) -> DataFrame:
    """First author-panel ``dd`` as shown, and the date it starts with."""
    raw = F.try_element_at("p.panel", F.lit(1))
    return parsed.select("id", raw.alias("raw"), C.forum_date(raw).alias("d"))


def normalize_timestamps(parsed: DataFrame) -> DataFrame:
    """Permalink time as shown (``abbr`` text, else span title) and parsed."""
    raw = F.coalesce("p.time_abbr", "p.time_title")
    return parsed.select("id", raw.alias("raw"), C.forum_time(raw).alias("ts"))


# -- media ----------------------------------------------------------------

def _counted_images(images: Column) -> Column:
    return F.filter(images, lambda i: i.data_url.isNotNull()
                    | F.coalesce(i.src.contains(ATTACHMENT_PATH), F.lit(False)))


def _host_label(src: Column) -> Column:
    host = F.try_parse_url(src, F.lit("HOST"))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.regexp_replace(host, r"\.[^.]*$", "")


def _embed_fields(e: Column) -> tuple[Column, Column, Column]:
    youtube = F.coalesce(e.src.contains("youtube"), F.lit(False))
    provider = F.coalesce(e.provider, F.when(youtube, F.lit("youtube")), _host_label(e.src))
    url = F.when(provider == "youtube", F.replace(e.src, F.lit("embed/"), F.lit("watch?v=")))\
        .otherwise(e.src)
    kind = (F.when(provider.isin(*PICTURE_PROVIDERS),
                   F.when(_is_gif(url), F.lit("gif")).otherwise(F.lit("pic")))
            .otherwise(F.lit("other")))
    return provider, url, kind


def extract_images(parsed: DataFrame) -> DataFrame:
    """Linked and attached body images in document order; smilies and other
    images without a full source are left out."""
    imgs = parsed.select("id", F.posexplode(_counted_images(F.col("p.images")))
                         .alias("i", "img"))
    url = F.coalesce("img.data_url", "img.src")
    return imgs.select(F.col("id").alias("post_id"), (F.col("i") + 1).cast("int").alias("pos"),
                       url.alias("url"), _is_gif(url).alias("is_gif"),
                       F.col("img.quoted").alias("quoted"))


def extract_embeds(parsed: DataFrame) -> DataFrame:
    """Embedded frames classified by provider as ``pic``, ``gif`` or ``other``."""
    ex = parsed.select("id", F.posexplode("p.embeds").alias("i", "e"))
    provider, url, kind = _embed_fields(F.col("e"))
    return ex.select(F.col("id").alias("post_id"), (F.col("i") + 1).cast("int").alias("pos"),
                     provider.alias("provider"), url.alias("url"), kind.alias("kind"),
                     F.col("e.quoted").alias("quoted"))


def media_count_columns() -> list[Column]:
    """``gifs``, ``pics`` and ``other_media`` of a parsed post ``p``.

    Counted from the parsed arrays in place (no explode, no shuffle).  Only
    unquoted media count, and the three counts are disjoint.
    """
    imgs = F.filter(_counted_images(F.col("p.images")), lambda i: ~i.quoted)
    embeds = F.filter("p.embeds", lambda e: ~e.quoted)
    kinds = F.transform(embeds, lambda e: _embed_fields(e)[2])
    img_gifs = F.size(F.filter(imgs, lambda i: _is_gif(F.coalesce(i.data_url, i.src))))

    def n_kind(k: str) -> Column:
        return F.size(F.filter(kinds, lambda x: x == k))

    gifs = img_gifs + n_kind("gif")
    pics = F.size(imgs) - img_gifs + n_kind("pic")
    return [gifs.cast("int").alias("gifs"), pics.cast("int").alias("pics"),
            n_kind("other").cast("int").alias("other_media")]


def media_lines() -> Column:
    """A line ``[kind] URL`` for each unquoted image and frame of a parsed post ``p``."""
    def image(i: Column) -> Column:
        url = F.coalesce(i.data_url, i.src)
        return F.concat(F.when(_is_gif(url), "[gif] ").otherwise("[pic] "), url)

    def frame(e: Column) -> Column:
        _, url, kind = _embed_fields(e)
        return F.concat(F.lit("["), kind, F.lit("] "), url)

    return F.concat(F.transform(F.filter(_counted_images(F.col("p.images")), lambda i: ~i.quoted), image),
                    F.transform(F.filter("p.embeds", lambda e: ~e.quoted), frame))


def media_counts(parsed: DataFrame) -> DataFrame:
    """Unquoted gifs, pictures and other media of every post with markup."""
    return parsed.select(F.col("id").alias("post_id"), *media_count_columns())


# -- mentions and rosters ---------------------------------------------------

def _mention(m: Column) -> tuple[Column, Column]:
    parts = F.split(m, ", ", 2)
    return (F.try_element_at(parts, F.lit(1)).try_cast("bigint"),
            F.try_element_at(parts, F.lit(2)))


def extract_mentions(parsed: DataFrame) -> DataFrame:
    """Users tagged in each post, in body order, repeats and quotes included."""
    ex = parsed.select("id", F.posexplode("p.mentions").alias("i", "m"))
    uid, name = _mention(F.col("m"))
    return ex.select(F.col("id").alias("post_id"), (F.col("i") + 1).cast("int").alias("pos"),
                     uid.alias("user_id"), name.alias("username"))


def page_posts(pages: DataFrame, keep: list[str], fields: Sequence[str] = (),
               with_html: bool = True) -> DataFrame:
    """One row per post element of each page: page columns in ``keep`` plus
    ``post_id``, ``post_html``, ``number_text``, the post's ``place`` on the
    page and its parsed ``fields`` in ``p``.  Pages with null html or no message list give no rows."""
    parsed = parse_page_posts(pages.where(F.col("html").isNotNull()), fields or ("number_text",), keep,
                              with_html=with_html)
    return (parsed.select(*keep, F.posexplode("posts").alias("place", "e"))
            .select(*keep, "place", F.col("e.id_text").try_cast("bigint").alias("post_id"),
                    F.col("e.html").alias("post_html"),
                    F.col("e.number_text").alias("number_text"), F.col("e.p").alias("p")))


def detect_rosters(pages: DataFrame, min_mentions: int = MIN_ROSTER_MENTIONS,
                   ignore: tuple[int, ...] = IGNORED_ROSTER_IDS) -> DataFrame:
    """Each thread's roster: the page-1 post with the most mentions.

    The latest-fetched page-1 snapshot of each thread is parsed; a post with
    at least ``min_mentions`` mentions (repeats, quoted and ignored ones
    included) qualifies, the most mentions win and ties go to the lower post
    id.  Entries follow mention order, skipping ``ignore`` ids; a repeated
    user keeps its first position, which leaves a gap.
    """
    first = latest_snapshots(pages.where(F.col("number") == 1)
                             .select("name", "number", "html", "fetched_at"))
    parsed = page_posts(first, keep=["name"], fields=["mentions"], with_html=False)
    counted = parsed.select("name", "post_id", F.col("p.mentions").alias("m"),
                            F.size("p.mentions").alias("n")).where(F.col("n") >= min_mentions)
    best = (counted.groupBy("name")
            .agg(F.max_by(F.struct("post_id", "m"),
                          F.struct(F.col("n"), -F.col("post_id"))).alias("r")))
    ids = F.transform("r.m", lambda m: F.struct(_mention(m)[0].alias("user_id"),
                                                 _mention(m)[1].alias("username")))
    kept = F.filter(ids, lambda x: ~F.coalesce(x.user_id.isin(*ignore), F.lit(False)))
    entries = best.select(F.col("name").alias("thread_name"), F.col("r.post_id").alias("post_id"),
                          F.posexplode(kept).alias("i", "e"))
    return (entries.groupBy("thread_name", F.col("e.user_id").alias("user_id"))
            .agg(F.min(F.struct("i", "e.username", "post_id")).alias("f"))
            .select("thread_name", "user_id", F.col("f.username").alias("username"),
                    (F.col("f.i") + 1).cast("int").alias("pos"),
                    F.col("f.post_id").alias("post_id")))


# -- pages ------------------------------------------------------------------

def index_pages(pages: DataFrame) -> DataFrame:
    """Page count and last post of each stored snapshot (page 0 excluded).

    ``max_page`` is Y of ``Page X of Y`` (1 with no page header); the last
    post is the last post element of the message list.
    """
    src = pages.where((F.col("number") >= 1) & F.col("html").isNotNull())
    parsed = parse_pages(src, keep=["name", "number", "fetched_at"], fields=["nav", "last_post"])
    last = F.col("pg.last_post")
    y = F.regexp_extract("pg.nav", r"Page\s+\d+\s+of\s+(\d+)", 1).try_cast("int")
    return parsed.select(
        "name", "number", "fetched_at",
        F.coalesce(y, F.lit(1)).alias("max_page"),
        F.regexp_extract(last.number_text, r"#\s*(\d+)", 1).try_cast("int").alias("last_post_num"),
        last.id_text.try_cast("bigint").alias("last_post_id"))


def extract_threads(pages: DataFrame) -> DataFrame:
    """Thread id, organizer and start date from each thread's first page.

    Uses the latest-fetched page-1 snapshot that has a title bar.
    """
    src = pages.where((F.col("number") == 1) & F.col("html").isNotNull())
    parsed = parse_pages(
        src, keep=["name", "fetched_at"],
        fields=["canonical", "starter_href", "starter_name", "start_abbr", "start_title",
                "has_title"]).where(F.col("pg.has_title"))
    best = (parsed.groupBy("name")
            .agg(F.max_by(F.struct(F.col("pg.canonical").alias("canonical"),
                                   F.col("pg.starter_href").alias("href"),
                                   F.col("pg.starter_name").alias("organizer"),
                                   F.coalesce("pg.start_abbr", "pg.start_title").alias("d")),
                          F.col("fetched_at")).alias("t")))
    return best.select(
        "name",
        F.regexp_extract("t.canonical", r"\.(\d+)/[^/]*$", 1).try_cast("bigint").alias("id"),
        F.col("t.organizer").alias("organizer"),
        C.member_id("t.href").alias("organizer_id"),
        C.forum_date("t.d").alias("start_date"))


def read_profiles(profile_pages: DataFrame) -> DataFrame:
    """Member records of profile pages: ``user_id`` as fetched, ``id`` as in
    the page's canonical link, name, location and join date.

    Join date is the first info-block ``dd`` holding ``, 20`` and no ``:``
    (which skips "Last Activity" times and message counts).
    """
    parsed = parse_profiles(profile_pages, keep=["user_id"])
    joined = F.try_element_at(
        F.filter("pr.dds", lambda d: d.contains(", 20") & ~d.contains(":")), F.lit(1))
    return parsed.select(
        "user_id",
        F.regexp_extract("pr.canonical", r"\.(\d+)/?$", 1).try_cast("bigint").alias("id"),
        F.col("pr.username").alias("username"),
        F.col("pr.address").alias("location"),
        C.forum_date(joined).alias("joindate"))


def extract_profiles(profile_pages: DataFrame) -> DataFrame:
    """Member records of profile pages under the id of their canonical link."""
    return read_profiles(profile_pages).drop("user_id")


def fetched_profiles(profile_pages: DataFrame) -> DataFrame:
    """Member records of profile pages under the id they were fetched for."""
    return read_profiles(profile_pages).drop("id").withColumnRenamed("user_id", "id")


def extract_likes(like_pages: DataFrame) -> DataFrame:
    """One row per liker of each fetched like page, with the page's time."""
    parsed = parse_like_pages(like_pages, keep=["post_id", "fetched_at"])
    ex = parsed.select("post_id", "fetched_at", F.explode("items").alias("it"))
    return ex.select("post_id", C.member_id("it.member_href").alias("user_id"),
                     C.forum_time("it.time_text").alias("timestamp"), "fetched_at")
