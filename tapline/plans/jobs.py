"""Jobs that write keyed tables, ledgers and digests.

Every job reads the stored tables under ``root`` and writes under
``store``; without one it takes a fresh folder under the cluster's shared
checkpoint folder (:func:`tapline.session.new_run_dir`).  Each returns the
table it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import chains as H
from tapline.operators import contests as G
from tapline.operators import digest as D
from tapline.operators import enrich as E
from tapline.operators import extract as X
from tapline.operators import ingest as I
from tapline.operators import merges as M
from tapline.operators import quality as Q
from tapline.operators import rewrite as W
from tapline.operators import selections as S
from tapline.operators import signs as N
from tapline.operators import typed as Y
from tapline.operators.catalog import parse_resume_points
from tapline.operators.edits import post_edits as post_edits_of
from tapline.operators.matching import match_senders as match
from tapline.schemas import ERRORS, POST_HTML, POSTS, TABLES
from tapline.session import new_run_dir
from tapline.sources import saved_pages as P
from tapline.sources.keyed import KeyedStore
from tapline.sources.tables import Store, read_table, table_path

# Tables a store copy carries.
COPIED_TABLES = ("thread_pages", "forum_posts", "post_html", "forum_likes", "forum_users",
                 "participants", "forum_threads")


def _store(spark: SparkSession, job: str, store: str | None) -> KeyedStore:
    return KeyedStore(spark, store or new_run_dir(spark, job))


def flag_hints(spark: SparkSession, root: str) -> DataFrame:
    """Hint flag of every post, from its own text and the rosters."""
    s = Store(spark, root)
    return E.flag_hints(s.forum_posts, s.post_html, s.participants)


def hint_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled members tagged in the own text of each hint post."""
    s = Store(spark, root)
    return E.hint_mentions(s.forum_posts, s.post_html, s.participants)


def hint_names(spark: SparkSession, root: str) -> DataFrame:
    """Roster members named without a tag in the own text of each hint post."""
    s = Store(spark, root)
    return N.hint_names(s.forum_posts, s.post_html, s.round_chat, s.participants)


def sender_signs(spark: SparkSession, root: str) -> DataFrame:
    """Per round, hints, quotes and likes that may tell who sends to whom."""
    s = Store(spark, root)
    hints = N.hint_posts(s.forum_posts, s.post_html, s.round_chat, s.participants)
    return N.sender_signs(s.forum_posts, s.post_html, s.forum_likes, s.participants, hints)


def complete_participants(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Participants with their blank sender, target, partner and haul fields
    filled from rosters, teams and posts, written back by thread and member."""
    s = Store(spark, root)
    derived = S.select_derived_hauls(s.forum_posts, s.post_html).select("id")
    hauls = s.forum_posts.select("id", "thread_name", "user_id").join(derived, "id", "left_semi")
    filled = M.complete_participants(s.participants, M.pair_partners(s.participants, s.teams), hauls)
    return _store(spark, "complete_participants", store).write("participants", filled)


def audit_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Posts that the store and the latest stored pages disagree on."""
    s = Store(spark, root)
    parsed = I.parse_snapshot_posts(I.newest_snapshots(s.thread_pages), with_html=False)
    shown = _store(spark, "audit_posts", store).write("shown", parsed.select(
        *I.POST_COLUMNS, "src_name", "src_number", "src_fetched_at", "place"))
    return Q.audit_posts(s.forum_posts, shown, I.winning_parsed(shown))


def enrich_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Posts with media counts and hint recomputed, written back by id."""
    s = Store(spark, root)
    out = E.enrich_posts(s.forum_posts, s.post_html, s.participants)
    written = _store(spark, "enrich_posts", store).write("forum_posts", out)
    return written.select("id", "thread_name", "user_id", "gifs", "pics", "other_media", "hint")


def upsert_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored snapshots applied in fetch order into a pages table keyed by
    (name, number); applying them again changes nothing."""
    ks = _store(spark, "upsert_pages", store)
    snaps = Store(spark, root).thread_pages
    old = ks.read("thread_pages", schema=TABLES["thread_pages"][0])
    if old is not None:
        key = ["name", "number", "fetched_at"]
        snaps = old.unionByName(snaps.join(old.select(*key), key, "left_anti"))
    return ks.write("thread_pages", M.upsert_pages(snaps))


def purge_empty_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages without the rows whose html is null."""
    return M.purge_empty_pages(Store(spark, root).thread_pages)


def merge_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Profile-page records merged into the users table."""
    s = Store(spark, root)
    merged = M.merge_users(s.forum_users, X.fetched_profiles(s.profile_pages))
    return _store(spark, "merge_users", store).write("forum_users", merged)


def user_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Author panels of every stored post, deduplicated and merged into users.

    Posts come from the latest snapshot of every stored page; sightings are
    applied in order of their first post.
    """
    s = Store(spark, root)
    ks = _store(spark, "user_backfill", store)
    fresh = I.parse_snapshot_posts(I.newest_snapshots(s.thread_pages), with_html=False)
    # Settling reads the sightings several times; write them once (one row
    # per distinct user record) so the pages are parsed once.
    sightings = ks.write("sightings", X.distinct_authors(I.author_sightings(fresh))
                         .where(F.col("id").isNotNull()))
    merged = M.merge_users(s.forum_users, M.settle_sightings(sightings))
    return ks.write("forum_users", merged)


def add_participants(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rosters of first pages added to participants for new pairs."""
    s = Store(spark, root)
    merged = M.add_participants(s.participants, X.detect_rosters(s.thread_pages))
    written = _store(spark, "add_participants", store).write("participants", merged)
    return written.select("thread_name", "user_id", "username", "my_sender", "haul_id", "list_order")


def pair_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partners and shared list positions of two-person teams."""
    s = Store(spark, root)
    return M.pair_partners(s.participants, s.teams)


def conform_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Key and reference violations of the stored tables, written out."""
    tables = {n: read_table(spark, root, n) for n in Q.KEYS}
    return _store(spark, "conform_tables", store).write("violations", Q.conform_tables(tables))


def quarantine_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Unparseable snapshots and posts, appended to the errors table."""
    ks = _store(spark, "quarantine_pages", store)
    rows = Q.quarantine_pages(Store(spark, root).thread_pages)
    ks.append("errors", rows)
    # A rerun appends the same rows again; reading drops those copies.
    return ks.read_appended("errors", ERRORS).distinct()


def copy_tables(spark: SparkSession, root: str, target: str | None = None,
                namespace: str = "copy", tables: tuple[str, ...] = COPIED_TABLES) -> DataFrame:
    """Copy the stored tables, row for row, to ``target/namespace``.

    Row counts of each source and copy are compared; a mismatch raises.
    Returns the copy of ``thread_pages``.
    """
    dest = f"{(target or new_run_dir(spark, 'copy_tables')).rstrip('/')}/{namespace}"
    for name in tables:
        # A copy never replaces data: an existing target table is an error.
        read_table(spark, root, name).write.mode("errorifexists").parquet(table_path(dest, name))
    for name in tables:
        a = read_table(spark, root, name).count()
        b = read_table(spark, dest, name).count()
        if a != b:
            raise RuntimeError(f"copy of {name} has {b} rows, source has {a}")
    return read_table(spark, dest, "thread_pages")


# DuckDB SQL of the returned copy: the stored pages, row for row.
COPY_TABLES_SQL = "SELECT * FROM thread_pages"


def guess_ledger(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Contest guesses of every post, also written as a headerless CSV:
    guess, username, time, post id, page, #order.

    The guesses are extracted once and stored; the ledger is written from
    the stored rows, so the post texts are read a single time.
    """
    guesses = _store(spark, "guesses", None).write(
        "guesses", G.extract_guesses(Store(spark, root).forum_posts))
    out = path or new_run_dir(spark, "guess_ledger")
    (guesses.select("guess", "username",
                    F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("time"),
                    "post_id", "thread_page", "order")
     .write.mode("errorifexists").option("header", False).csv(out))
    return guesses


def parse_threads_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Parse the pages of threads with work and merge their posts.

    Threads that are new or behind are parsed from their resume page on,
    using the latest snapshot of each page; the parsed posts replace stored
    posts of the same id.  Writes posts, post markup and the errors of
    posts whose time does not parse.  A rerun starts from the posts that
    ``store`` holds; with no new pages it finds no work and writes nothing.
    """
    s = Store(spark, root)
    ks = _store(spark, "parse_threads_batch", store)
    pages = s.thread_pages
    posts, html = ks.read("forum_posts", schema=POSTS), ks.read("post_html", schema=POST_HTML)
    rerun = posts is not None and html is not None
    if not rerun:
        posts, html = s.forum_posts, s.post_html
    work = (parse_resume_points(pages, posts, s.forum_threads)
            .where(F.col("status").isin("new", "behind")).select("name", "start_page"))
    kept = I.newest_snapshots(pages.join(work, "name").where(F.col("number") >= F.col("start_page")))
    # Parse once: the parsed posts feed three writes, and re-running the
    # markup parse for each would triple the most expensive step.
    fresh = ks.write("parsed", I.parse_snapshot_posts(kept))
    if rerun and fresh.isEmpty():
        return posts.select(*I.POST_COLUMNS)
    ks.append("errors", I.bad_time_rows(fresh))
    ks.write("post_html", I.merged_html(html, fresh))
    merged = I.merged_posts(posts, fresh, s.participants, I.thread_urls(pages))
    return ks.write("forum_posts", merged).select(*I.POST_COLUMNS)


def digest_selections(s: Store) -> DataFrame:
    """The four standard digest selections with their sort keys."""
    return S.standard_selections(s.forum_posts, s.post_html, s.participants).drop("markup")


def render_post_cards(spark: SparkSession, root: str) -> DataFrame:
    """Digest cards of every stored post."""
    s = Store(spark, root)
    return D.render_post_cards(s.forum_posts.select("id"), s.post_html, s.forum_posts,
                               s.forum_users)


def build_digests(spark: SparkSession, root: str) -> DataFrame:
    """All-posts digests of every thread, split into parts."""
    s = Store(spark, root)
    sel = S.select_all_posts(s.forum_posts, s.post_html).select(
        F.lit("all_posts").alias("selection"), "thread_name", "id", "thread_page",
        F.struct(F.col("id")).alias("ord"))
    cards = D.render_post_cards(sel, s.post_html, s.forum_posts, s.forum_users)
    return D.build_digests(sel, cards, W.build_page_shells(s.thread_pages))


def thread_digest_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build and write the digests of every thread and standard selection."""
    s = Store(spark, root)
    sel = digest_selections(s)
    cards = D.render_post_cards(sel, s.post_html, s.forum_posts, s.forum_users)
    # Cards are stored once, so the per-selection totals in the footers
    # are counted from two small columns instead of a second parse.
    rows = _store(spark, "digest_cards", None).write("cards", D.card_rows(sel, cards))
    totals = rows.groupBy("thread_name", "selection").agg(F.count(F.lit(1)).alias("total"))
    digests = D.assemble_digests(rows, W.build_page_shells(s.thread_pages), totals)
    out = D.write_digests(digests, path or new_run_dir(spark, "thread_digest_job"))
    return (spark.read.text(out, wholetext=True)
            .select("thread_name", "selection", "part", F.col("value").alias("html")))


def write_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the all-posts digests and return one row per written part."""
    digests = build_digests(spark, root)
    out = D.write_digests(digests, path or new_run_dir(spark, "write_digests"))
    return (spark.read.text(out, wholetext=True)
            .select("thread_name", "selection", "part", F.length("value").alias("chars")))


def reply_trees(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every post's place in the conversation that its quotes lead back to."""
    s = Store(spark, root)
    return H.reply_trees(s.forum_posts, s.post_html, _store(spark, "reply_trees", store))


def gift_chains(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every participant's place in the chain of givers of their round."""
    return H.gift_chains(Store(spark, root).participants, _store(spark, "gift_chains", store))


def post_edits(spark: SparkSession, root: str) -> DataFrame:
    """What members changed in their posts between two snapshots of a page."""
    s, columns = Store(spark, root), ["name", "number", "html", "fetched_at"]
    return post_edits_of(s.thread_pages.select(*columns).unionByName(s.page_archive.select(*columns)))


def match_senders(spark: SparkSession, root: str) -> DataFrame:
    """One likely sender for each member without a known one, by all signs of a round at once."""
    return match(sender_signs(spark, root))


def migrate_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Move an older, untyped store into typed tables, and judge each value.

    Writes the tables under their names and ``misfits``, the values that do
    not fit their column; returns all values.
    """
    ks = _store(spark, "migrate_store", store)
    typed = ks.write("typed", Y.type_records(Store(spark, root).old_store, Y.OLD_TABLES))
    for table in Y.OLD_TABLES:
        ks.write(table, Y.typed_table(typed, table))
    cells = Y.typed_cells(typed)
    ks.write("misfits", cells.where(~F.col("fits")))
    return cells


def import_saved_pages(spark: SparkSession, folder: str, threads: DataFrame, store: str | None = None) -> DataFrame:
    """Load page files saved under ``folder`` into a pages table keyed by thread and page.

    Thread and page are read from the files.  Files that are no thread page
    or hold no posts go to ``rejected``, with the reason.
    """
    ks = _store(spark, "import_saved_pages", store)
    found = ks.write("files", P.summarize_saved_pages(P.read_saved_pages(spark, folder)))
    ks.write("rejected", found.where(F.col("problem").isNotNull()).select("file", "problem"))
    return ks.write("pages", P.newest_saved_pages(found, threads))
