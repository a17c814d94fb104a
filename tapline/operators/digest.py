"""Thread digests: selected posts as cards inside an empty page shell.

A digest is one HTML document per thread and selection.  A long thread's
digest is split into numbered parts by page range (``pages_per_part``
pages each), so no document — and no task — grows with the thread: a
thread holding a third of all posts still yields many bounded parts.
Within a part the cards follow the selection's order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import columns as C
from tapline.operators.extract import parsed_posts
from tapline.operators.rewrite import SHELL_SLOT, cuts, edit, splice

# Thread pages whose posts go into one digest part (at most 500 posts).
PAGES_PER_PART = 25


def part_of(pages_per_part: int = PAGES_PER_PART) -> Column:
    """The digest part that a post's ``thread_page`` belongs to."""
    return ((F.coalesce("thread_page", F.lit(1)) - 1) / F.lit(pages_per_part)).cast("int") + 1


def render_post_cards(selected: DataFrame, post_html: DataFrame, posts: DataFrame,
                      users: DataFrame) -> DataFrame:
    """Digest cards for the selected posts.

    Likes bar, member title, avatar, metadata bar, "new" marks and inlined
    media blobs are removed; the location link becomes plain text cut to a
    short location; a line with post id, page link and date goes on top.
    ``selected`` needs ``id``; every other input is joined on the post id.
    """
    ids = selected.select("id").distinct()
    parsed = parsed_posts(post_html.join(ids, "id", "left_semi"), keep=["id", "html"],
                          fields=["drop", "location_link"])
    p = posts.select("id", "thread_page", "timestamp", "url", "user_id")
    j = parsed.join(p, "id", "left")
    loc = F.col("p.location_link")
    place = edit(loc["start"], loc["end"], C.escaped(C.shorten_location(loc["text"])))
    body = splice(F.col("html"), F.concat(cuts("p.drop"), F.filter(
        F.array(place), lambda e: e["start"].isNotNull())))
    pid = F.col("id").cast("string")
    page = F.concat(F.lit("page "), F.coalesce(F.col("thread_page").cast("string"), F.lit("unknown")))
    about = F.concat_ws(", ", F.concat(F.lit("#"), pid),
                        F.coalesce(F.concat(F.lit('<a href="'), C.escaped(F.col("url")), F.lit('">'), page, F.lit("</a>")), page),
                        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
    card = F.concat(F.lit('<article class="card" id="'), pid, F.lit('"><p class="about">'), about, F.lit("</p>"),
                    body, F.lit("</article>"))
    return j.select("id", card.alias("card"))


def card_rows(selected: DataFrame, cards: DataFrame,
              pages_per_part: int = PAGES_PER_PART) -> DataFrame:
    """Each selected post's card with its digest part and sort key.

    ``selected`` has ``selection``, ``thread_name``, ``id``, ``thread_page``
    and an ``ord`` sort key; ``cards`` has ``id`` and ``card``.
    """
    return (selected.join(cards, "id")
            .select("thread_name", "selection", "thread_page", "ord", "card",
                    part_of(pages_per_part).alias("part")))


def build_digests(selected: DataFrame, cards: DataFrame, shells: DataFrame,
                  pages_per_part: int = PAGES_PER_PART) -> DataFrame:
    """Join each selection's cards, in selection order, into the thread shell.

    ``shells`` has ``name`` and ``html``.  Each part ends with a footer
    naming the part and counting its posts.  Parts are built by one
    aggregation, so the cards (and the markup parse behind them) are
    computed once; see :func:`assemble_digests` for footers that also count
    the whole selection.
    """
    return assemble_digests(card_rows(selected, cards, pages_per_part), shells)


def assemble_digests(rows: DataFrame, shells: DataFrame,
                     totals: DataFrame | None = None) -> DataFrame:
    """Digest parts from :func:`card_rows` output.

    With ``totals`` (``thread_name``, ``selection``, ``total``) the footer
    also counts the posts of the whole selection.  Pass totals computed
    from stored card rows: counting reads two small columns, while counting
    from a plan would compute the cards a second time.
    """
    parts = (rows.groupBy("thread_name", "selection", "part")
             .agg(F.expr("listagg(card, '\n') WITHIN GROUP (ORDER BY ord)").alias("body"),
                  F.count(F.lit(1)).alias("posts"),
                  F.min("thread_page").alias("first_page"),
                  F.max("thread_page").alias("last_page")))
    if totals is not None:
        parts = parts.join(totals, ["thread_name", "selection"], "left")
    j = parts.join(shells.select(F.col("name").alias("thread_name"), F.col("html").alias("shell")),
                   "thread_name", "left")
    pages = F.when(F.col("first_page").isNull(), F.lit("")).otherwise(F.concat(
        F.lit(", pages "), F.col("first_page").cast("string"), F.lit(" to "),
        F.col("last_page").cast("string")))
    of_total = (F.concat(F.lit(" of "), F.col("total").cast("string"), F.lit(" in the selection"))
                if totals is not None else F.lit(""))
    footer = F.concat(F.lit('<p class="part-summary">Part '), F.col("part").cast("string"),
                      pages, F.lit(": "), F.col("posts").cast("string"), F.lit(" posts"),
                      of_total, F.lit("</p>"))
    filled = F.concat(F.col("body"), footer)
    html = F.when(F.col("shell").isNotNull(), F.replace("shell", F.lit(SHELL_SLOT), filled)) \
        .otherwise(F.concat(F.lit("<html><body><ol>"), filled, F.lit("</ol></body></html>")))
    return j.select("thread_name", "selection", "part", "posts", html.alias("html"))


def write_digests(digests: DataFrame, path: str) -> str:
    """Write one HTML document per thread, selection and part under a new
    run folder ``path/run=<id>/thread_name=…/selection=…/part=…`` and
    return that folder.

    Run ids sort by time, so the newest run folder holds the current
    documents and replaces the earlier ones for readers; earlier runs are
    left in place, never deleted.  Each document is written by one task.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    out = f"{path.rstrip('/')}/run={run}"
    (digests.select("thread_name", "selection", "part", "html")
     .repartition("thread_name", "selection", "part")
     .write.mode("errorifexists")
     .partitionBy("thread_name", "selection", "part").text(out))
    return out
