"""Markup rewrites for stored pages and posts.

The parse pass (:mod:`tapline.operators.parse`) records where the elements
to change start and end; :func:`splice` then cuts and inserts there with
native string functions.  Equal elements are told apart by their place, and
every rewrite stays inside one row: no explode and no shuffle unless a
rewrite needs facts from other rows (quote links).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.extract import _counted_images, _embed_fields, parsed_posts
from tapline.operators.parse import parse_pages
from tapline.sources.tables import latest_snapshots

# Ad switches found in stored pages and what they become: page-level ads
# are turned off and the ad loader's name is made unrecognisable.
AD_FLAG_REPLACEMENTS = (
    ("enable_page_level_ads: true", "enable_page_level_ads: false"),
    ("adsbygoogle", "adsdisabled"),
)

# A quote back-link to post N on the forum, as rendered in quote headers.
QUOTE_LINK_RE = r"^goto/post\?id=(\d+)#post-(\d+)$"

# Where the forum serves full-size attachments, for relative thumbnail links.
ATTACHMENT_BASE = "https://forum.example.test/community/"

# Marks the spot in a page shell where digest posts go.
SHELL_SLOT = "<!--posts-->"


def _fold_replace(html: Column, pairs: Column) -> Column:
    """Apply each ``(old, new)`` struct of ``pairs`` to ``html`` in order."""
    return F.aggregate(F.coalesce(pairs, F.array()), html,
                       lambda acc, r: F.replace(acc, r.old, r.new))


def edit(start: Column, end: Column, text: Column) -> Column:
    """Put ``text`` in place of the characters from ``start`` up to ``end``
    (0-based; equal offsets insert)."""
    # The negated end sorts an element before the ones inside it.
    return F.struct(start.alias("start"), (-end).alias("neg_end"), text.alias("text"))


def cuts(spans: str) -> Column:
    """Edits that remove each ``(start, end)`` of an array column."""
    return F.transform(spans, lambda s: edit(s["start"], s["end"], F.lit("")))


def splice(html: Column, edits: Column) -> Column:
    """``html`` with an array of :func:`edit` structs applied in one walk.

    An edit inside a part that another one replaced is left out.
    """
    def step(done: Column, e: Column) -> Column:
        put = F.concat(done["out"], F.substring(html, done["at"] + 1, e["start"] - done["at"]),
                       F.coalesce(e["text"], F.lit("")))
        return F.when(e["start"] < done["at"], done).otherwise(
            F.struct(put.alias("out"), (-e["neg_end"]).alias("at")))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(F.array_sort(edits), start, step, lambda done: F.concat(
        done["out"], F.substring(html, done["at"] + 1, F.char_length(html))))


def collapse_blank_lines(post_html: DataFrame) -> DataFrame:
    """Runs of blank lines and ``<br/>`` lines collapsed in post markup."""
    return (post_html.where(F.col("html").isNotNull())
            .select("id", C.collapse_blank_lines("html").alias("html")))


def localize_quote_links(post_html: DataFrame) -> DataFrame:
    """Quote back-links become ``#N`` anchors when post N is stored in the
    same thread; links to posts not stored stay as they are.

    The quoted ids of each post are checked with a semi join on
    (thread, id); only the few resolvable links travel back to the post.
    """
    base = post_html.where(F.col("html").isNotNull())
    parsed = parsed_posts(base, fields=["quote_links"])
    links = (parsed.select("id", "thread_name", F.explode("p.quote_links").alias("q"))
             .select("id", "thread_name", F.col("q.tag").alias("tag"),
                     F.regexp_extract("q.href", QUOTE_LINK_RE, 1).try_cast("bigint").alias("qid"),
                     F.regexp_extract("q.href", QUOTE_LINK_RE, 2).try_cast("bigint").alias("qid2"),
                     F.col("q.href").alias("href"))
             .where(F.col("qid").isNotNull() & (F.col("qid") == F.col("qid2"))))
    stored = post_html.select(F.col("id").alias("qid"), "thread_name")
    ok = links.join(stored, ["qid", "thread_name"], "left_semi")
    fixes = (ok.select("id", F.struct(
        F.col("tag").alias("old"),
        F.replace("tag", F.col("href"), F.concat(F.lit("#"), F.col("qid").cast("string")))
        .alias("new")).alias("r"))
        .groupBy("id").agg(F.array_distinct(F.collect_list("r")).alias("fixes")))
    out = base.select("id", "html").join(fixes, "id", "left")
    return out.select("id", _fold_replace(F.col("html"), F.col("fixes")).alias("html"))


def _bullets(html: Column) -> Column:
    """Bare ordered lists as bullet lists; lists with attributes stay.

    Walks over the list tags with a stack of open lists (``b`` for bare
    ones), so each closing tag changes with the tag it closes.
    """
    tag = "</?ol(?: [^>]*)?>"
    parts = F.arrays_zip(F.split(html, tag, -1).alias("text"),
                         F.regexp_extract_all(html, F.lit(tag), F.lit(0)).alias("tag"))

    def step(done: Column, part: Column) -> Column:
        found = F.coalesce(part["tag"], F.lit(""))
        closes, bare = found == "</ol>", found == "<ol>"
        new = F.when(bare, "<ul>").when(closes & done["open"].startswith("b"), "</ul>").otherwise(found)
        stack = (F.when(closes, F.substring(done["open"], 2, 1 << 30)).when(bare, F.concat(F.lit("b"), done["open"]))
                 .when(found != "", F.concat(F.lit("a"), done["open"])).otherwise(done["open"]))
        return F.struct(stack.alias("open"), F.concat(done["out"], part["text"], new).alias("out"))

    start = F.struct(F.lit("").alias("open"), F.lit("").alias("out"))
    return F.when(html.contains("<ol"), F.aggregate(parts, start, step, lambda done: done["out"])).otherwise(html)


def normalize_post_markup(post_html: DataFrame) -> DataFrame:
    """Bare ``<ol>`` lists become ``<ul>`` and each post is wrapped in a
    section that links can address by the post's id."""
    h = F.col("html")
    wrapped = F.concat(F.lit('<section class="post" id="'), F.col("id").cast("string"), F.lit('">'),
                       _bullets(h), F.lit("</section>"))
    return post_html.where(h.isNotNull()).select("id", wrapped.alias("html"))


def expand_thumbnails(post_html: DataFrame, base: str = ATTACHMENT_BASE) -> DataFrame:
    """Each thumbnail link (``a.LbTrigger`` around an ``img``) becomes the
    full-size attachment image it points to."""
    parsed = parsed_posts(post_html, keep=["id", "html"], fields=["thumbs"])

    def full(t: Column) -> Column:
        return F.when(t.href.startswith("http"), t.href).otherwise(F.concat(F.lit(base), t.href))

    # A link without a target or without an image inside is no thumbnail.
    thumbs = F.filter("p.thumbs", lambda t: t.href.isNotNull() & t.img_src.isNotNull())
    images = F.transform(thumbs, lambda t: edit(t["start"], t["end"], F.concat(
        F.lit('<img src="'), C.escaped(full(t)), F.lit('" class="bbCodeImage" data-url="'), C.escaped(full(t)), F.lit('" />'))))
    return parsed.select("id", splice(F.col("html"), images).alias("html"))


def inline_media_links(post_html: DataFrame) -> DataFrame:
    """The URL of each counted image goes on its own line before it, and
    ``[kind] URL`` before each embedded frame (kind as in media counts)."""
    parsed = parsed_posts(post_html, keep=["id", "html"], fields=["images", "embeds"])
    imgs = F.transform(_counted_images(F.col("p.images")), lambda i: edit(
        i["at"], i["at"], F.concat(C.escaped(F.coalesce(i.data_url, i.src)), F.lit("\n"))))

    def label(e: Column) -> Column:
        _, url, kind = _embed_fields(e)
        return edit(e["at"], e["at"], F.concat(F.lit("["), kind, F.lit("] "), C.escaped(url), F.lit("\n")))

    lines = F.concat(imgs, F.transform("p.embeds", label))
    return parsed.select("id", splice(F.col("html"), lines).alias("html"))


def _ad_free(html: Column) -> Column:
    for old, new in AD_FLAG_REPLACEMENTS:
        html = F.replace(html, F.lit(old), F.lit(new))
    return html


def clean_pages(pages: DataFrame) -> DataFrame:
    """Stored pages with ad flags off and the notice panel removed."""
    keys = ["name", "number", "url", "last_post_num", "last_post_id", "fetched_at"]
    parsed = parse_pages(pages, keep=keys + ["html"], fields=["notices"])
    cleaned = _ad_free(splice(F.col("html"), cuts("pg.notices")))
    return parsed.select("name", "number", "url", cleaned.alias("html"), "last_post_num",
                         "last_post_id", "fetched_at")


def build_page_shells(pages: DataFrame) -> DataFrame:
    """One empty page per thread, from its latest-fetched first page with a
    message list.

    The message list is emptied down to a slot for digest posts; the
    header, login bar, quick reply, quick navigation and notice panel are
    removed; ads are switched off; and "Page X of Y" names the highest
    stored page of the thread.
    """
    stored = pages.where(F.col("number") >= 1).groupBy("name").agg(
        F.max("number").alias("max_page"))
    # An error page stored later than a good one must not cost the thread its shell.
    first = latest_snapshots(pages.where((F.col("number") == 1) & F.col("html").contains("messageList"))
                             .select("name", "number", "html", "fetched_at"))
    parsed = parse_pages(first, keep=["name", "html"], fields=[
        "has_list", "notices", "chrome", "list_start", "list_end"]).where(F.col("pg.has_list"))
    slot = F.array(edit(F.col("pg.list_start"), F.col("pg.list_end"), F.lit(SHELL_SLOT)))
    shell = _ad_free(splice(F.col("html"), F.concat(slot, cuts("pg.chrome"), cuts("pg.notices"))))
    out = parsed.select("name", shell.alias("html")).join(stored, "name")
    nav = F.regexp_replace("html", r"Page (\d+) of \d+",
                           F.concat(F.lit("Page $1 of "), F.col("max_page").cast("string")))
    return out.select("name", nav.alias("html"), "max_page")
