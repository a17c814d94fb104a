"""Operators on small hand-built tables (names and texts are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from tapline import schemas as T
from tapline.operators import catalog as K
from tapline.operators import contests as G
from tapline.operators import extract as X
from tapline.operators import reports as R
from tests.helpers import mention, page, post_li, quote

TS = dt.datetime(2018, 1, 1, 10, 0)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def posts_df(spark, recs):
    full = [(i, "u", u, text, TS, num, (num - 1) // 20 + 1, th, g, p, 0, 0, "x")
            for i, u, text, num, th, g, p in recs]
    return spark.createDataFrame(full, T.POSTS)


def html_df(spark, recs):
    return spark.createDataFrame(recs, T.POST_HTML)


def test_media_counts(spark):
    body = ('<img src="s/smilie.png" class="mceSmilie" />'
            '<img src="https://m.test/a.gif" data-url="https://m.test/a.gif" />'
            '<img src="https://forum.example.test/community/attachments/b-gif.12/" />'
            '<img src="https://m.test/c.jpg" data-url="https://m.test/c.jpg" />'
            + quote("q", 1, '<img src="https://m.test/d.jpg" data-url="https://m.test/d.jpg" />'
                    '<iframe src="https://m.test/tube/embed/x"></iframe>')
            + '<span data-s9e-mediaembed="instagram"><iframe src="https://m.test/p-gif.1">'
              '</iframe></span><iframe src="https://www.youtube.com/embed/abc"></iframe>')
    h = html_df(spark, [(1, "T", post_li(1, 1, body=body)), (2, "T", None),
                        (3, "T", post_li(3, 2, body="nothing"))])
    parsed = X.parsed_posts(h)
    assert rows(X.media_counts(parsed), "post_id", "gifs", "pics", "other_media") == [
        (1, 3, 1, 1), (3, 0, 0, 0)]
    emb = rows(X.extract_embeds(parsed), "pos", "provider", "url", "kind", "quoted")
    assert emb[:1] == [(1, "m", "https://m.test/tube/embed/x", "other", True)]
    assert emb[1:] == [(2, "instagram", "https://m.test/p-gif.1", "gif", False),
                       (3, "youtube", "https://www.youtube.com/watch?v=abc", "other", False)]


def test_participation_ratios(spark):
    p = posts_df(spark, [(1, 1, "", 1, "T", 1, 0), (2, 1, "", 2, "T", 0, 0),
                         (3, 2, "", 3, "T", 0, 0), (4, 3, "", 4, "T", 0, 0),
                         (5, 3, "", 5, "T", 0, 0), (6, 3, "", 6, "T", 0, 0),
                         (7, 3, "", 7, "T", 0, 0)])
    likes = spark.createDataFrame([(1, 9, TS), (2, 9, TS), (2, 8, TS), (3, 2, TS),
                                   (3, 3, TS)], T.LIKES)
    users = spark.createDataFrame([(1, "one", None, None, None)], T.USERS)
    parts = spark.createDataFrame([], T.PARTICIPANTS)
    got = {r["user_id"]: r for r in R.participation_stats(users, p, likes, parts).collect()}
    # user 1: 1 gif like of 3 received
    assert (got[1]["likes_rec"], got[1]["likes_from_gifs"], got[1]["gif_like_pct"]) == (3, 1, 33)
    # user 2: no likes received; gave 1 with liked posts 3 - own posts 1 = 2
    assert (got[2]["gif_like_pct"], got[2]["like_rate_pct"]) == (0, 50)
    # user 3: gave 1, divisor 3 - 4 = -1 -> -100
    assert got[3]["like_rate_pct"] == -100
    assert got[1]["username"] == "one" and got[3]["username"] == "u"


def test_int_percent_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 3), (1, -3), (1, 0), (0, 5)], "n long, d long")
    assert [r[0] for r in df.select(R.int_percent(F.col("n"), F.col("d"))).collect()] == [
        33, -33, 0, 0]


def test_tenure_string_order(spark):
    parts = spark.createDataFrame([("SSF07", 5, "x") + (None,) * 9,
                                   ("Fest18", 5, "x") + (None,) * 9,
                                   ("Fest18", 6, "y") + (None,) * 9], T.PARTICIPANTS)
    users = spark.createDataFrame([(5, "five", None, None, None)], T.USERS)
    assert rows(R.tenure(parts, users), "user_id", "rounds", "first_round", "latest_round") == [
        (5, 2, "Fest18", "SSF07")]


def _roster_pages(spark, posts):
    html = page(posts)
    return spark.createDataFrame([("R1", 1, "u", html, None, None, TS)], T.PAGES)


def test_rosters(spark):
    eight = "".join(mention(i, f"m{i}") for i in range(1, 9))
    nine = "".join(mention(i, f"m{i}") for i in range(1, 10))
    assert X.detect_rosters(_roster_pages(spark, [post_li(1, 1, body=eight)])).count() == 0
    two = _roster_pages(spark, [post_li(5, 1, body=nine),
                                post_li(3, 2, body=nine.replace("m1", "z1"))])
    assert {r["post_id"] for r in X.detect_rosters(two).collect()} == {3}
    abac = (mention(20, "A") + mention(-1, "ghost") + mention(21, "B") + mention(20, "A")
            + mention(3611, "bot") + mention(22, "C") + "".join(
                mention(100 + i, f"f{i}") for i in range(4)))
    got = rows(X.detect_rosters(_roster_pages(spark, [post_li(9, 1, body=abac)])), "user_id", "pos")
    assert got[:3] == [(20, 1), (21, 2), (22, 4)]


def test_parse_resume_points(spark):
    threads = spark.createDataFrame([(n, 1, "u", "t", "Y", None, None, 1, "o")
                                     for n in ("A", "B", "C", "D")], T.THREADS)
    pages = spark.createDataFrame([("A", 2, "u", "h", 45, 100, TS), ("B", 2, "u", "h", 40, 100, TS),
                                   ("C", 1, "u", "h", 5, 9, TS), ("D", 1, "u", "h", 5, 7, TS)],
                                  T.PAGES)
    posts = posts_df(spark, [(50, 1, "", 39, "A", 0, 0), (60, 1, "", 40, "B", 0, 0),
                             (7, 1, "", 5, "D", 0, 0)])
    got = rows(K.parse_resume_points(pages, posts, threads), "name", "status", "start_page")
    assert got == [("A", "behind", 2), ("B", "behind", 3), ("C", "new", 1),
                   ("D", "up_to_date", None)]


def test_guesses(spark):
    text = "0 7 500! 1,000 1000 1001 007\n> 5 quoted\n[pic] 6 media\n+12 13"
    p = posts_df(spark, [(1, 1, text, 1, "T", 0, 0), (2, 1, None, 2, "T", 0, 0)])
    assert rows(G.extract_guesses(p), "order", "guess") == [
        ("#1", 7), ("#2", 1000), ("#3", 7), ("#4", 12), ("#5", 13)]


def test_draw_is_stable_and_complete(spark):
    entries = spark.createDataFrame([("LIF1", u) for u in range(50)] + [("LIF2", 1), ("LIF2", 2)],
                                    "thread_name string, user_id long")
    a = rows(G.draw_winners(entries), "thread_name", "rank", "user_id")
    b = rows(G.draw_winners(entries.repartition(7)), "thread_name", "rank", "user_id")
    assert a == b
    assert [r for r in a if r[0] == "LIF2"] == sorted([r for r in a if r[0] == "LIF2"])
    assert len([r for r in a if r[0] == "LIF2"]) == 2 and len(a) == 5


def test_quarantine_pages(spark):
    from tapline.operators import quality as Q

    t = dt.datetime(2019, 1, 1)
    good = page([post_li(1, 1), post_li(2, 2, time="Feb 30, 2018 at 1:00 PM"),
                 post_li(3, 3, time="sometime")])
    # made up for the test: an error page without a message list
    error_page = "<html><body><div class='errorPanel'>Oops</div></body></html>"
    pages = spark.createDataFrame([
        ("R", 0, "u0", None, None, None, t), ("R", 1, "u1", good, 3, 3, t),
        ("R", 2, "u2", None, None, None, t), ("R", 3, "u3", error_page, None, None, t),
        ("R", 4, "u4", page([]), None, None, t)], T.PAGES)
    got = sorted((tuple(r) for r in Q.quarantine_pages(pages)
                  .select("post_id", "url", "notes").collect()), key=repr)
    assert got == sorted([(None, "u2", "no_html"), (None, "u3", "no_posts"),
                          (2, "u1", "bad_time"), (3, "u1", "bad_time")], key=repr)


def test_quote_graph_counts_direct_quotes_only(spark):
    from tapline.operators.quotes import quote_graph

    nested = quote("bob", 2, quote("carol", 3, "inner") + "outer")
    h = html_df(spark, [
        (1, "T", post_li(1, 1, user_id=10, body=nested + " reply")),
        (4, "T", post_li(4, 4, user_id=10, body=quote("bob", 2, "x") + quote("dan", 9, "y"))),
        (5, "T", post_li(5, 5, user_id=12, body=quote("bob", 2, "z")))])
    p = posts_df(spark, [(2, 11, "", 2, "T", 0, 0), (3, 13, "", 3, "T", 0, 0),
                         (1, 10, "", 1, "T", 0, 0), (4, 10, "", 4, "T", 0, 0),
                         (5, 12, "", 5, "T", 0, 0)])
    assert rows(quote_graph(p, h), "thread_name", "user_id", "quoted_user_id", "quotes") == [
        ("T", 10, 11, 2), ("T", 12, 11, 1)]


def test_member_regions(spark):
    # made-up places for the test
    rmap = spark.createDataFrame([("North Vale", "NV", "West"), ("Corran", "CR", "Northeast")],
                                 T.REGION_MAP)
    users = spark.createDataFrame([
        (1, "a", "  north vale ", None, None), (2, "b", "Smalltown, cr", None, None),
        (3, "c", "Greater Elsewhere Area", None, None), (4, "d", None, None, None),
        (5, "e", "Corran", "Stored", None), (6, "f", "Town,NV", None, None)], T.USERS)
    assert rows(R.member_regions(users, rmap), "id", "region") == sorted(
        [(1, "West"), (2, "Northeast"), (3, None), (4, None), (5, "Stored"), (6, "West")],
        key=lambda r: r[0])


def test_guess_ledger_csv_matches_returned_rows(spark, data_dir, scratch):
    from tapline.plans import jobs

    out = f"{scratch}/ledger"
    rows_ = jobs.guess_ledger(spark, f"{data_dir}/odd", path=out)
    csv = spark.read.schema("guess int, username string, time string, post_id long, "
                            "thread_page int, order string").csv(out)
    want = rows_.select("guess", "username",
                        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("time"),
                        "post_id", "thread_page", "order")
    assert csv.count() == want.count() > 0
    assert csv.exceptAll(want).count() == 0 and want.exceptAll(csv).count() == 0


def test_like_refresh_batch_starting_points(spark):
    t = dt.datetime
    posts = posts_df(spark, [(1, 10, "", 1, "SSF1", 0, 0), (2, 10, "", 2, "SSF1", 0, 0),
                             (3, 10, "", 3, "Other", 0, 0)])
    posts = posts.withColumn("timestamp", F.when(F.col("id") == 1, F.lit(t(2019, 5, 1)))
                             .otherwise(F.lit(t(2019, 5, 20))).cast("timestamp_ntz"))
    threads = spark.createDataFrame([("SSF1", 1, "u", "t", "Y", None, None, 1, "o"),
                                     ("Other", 2, "u", "t", "Y", None, None, 1, "o")], T.THREADS)

    def ids(df):
        return [r["id"] for r in df.collect()]

    assert ids(K.like_refresh_batch(posts, threads)) == [2]
    assert ids(K.like_refresh_batch(posts, threads, from_post_id=1)) == [1, 2]
    assert ids(K.like_refresh_batch(posts, threads, since=t(2019, 4, 1))) == [1, 2]
    assert ids(K.like_refresh_batch(posts, threads, from_post_id=1, limit=1)) == [1]


def test_participation_scoped_to_threads_equals_filtered_report(spark, data_dir):
    from tapline.sources.tables import Store

    s = Store(spark, f"{data_dir}/sf0.01")
    full = R.participation_stats(s.forum_users, s.forum_posts, s.forum_likes, s.participants)
    names = sorted(r[0] for r in full.select("thread_name").distinct().collect())
    some = names[::2]  # every other round
    scoped = R.participation_stats(s.forum_users, s.forum_posts, s.forum_likes, s.participants,
                                   threads=some)
    want = full.where(F.col("thread_name").isin(some))
    assert scoped.count() == want.count() > 0
    assert scoped.exceptAll(want).count() == 0
