"""Jobs over whole stores: fetch plans, post texts, users, parsed posts and digests.

The small store's names, posts and pages are made up for the tests.
"""

import datetime as dt
import re

import pytest

from tapline.operators import catalog as K
from tapline.plans import catalog, extraction, jobs
from tapline.schemas import TABLES
from tests.helpers import FORUM, page, post_li, quote
from tests.oracle import duck

URL = FORUM + "threads/round-one.1000001/"
OLD, NEW = dt.datetime(2018, 3, 7), dt.datetime(2018, 3, 8)


@pytest.fixture()
def store(spark, scratch):
    """One ongoing thread whose page was stored twice, before and after the second post."""
    posts = [post_li(101, 1, 10, "alice", "first words"),
             post_li(102, 2, 11, "bob", quote("alice", 101, "first words") + "an answer", dds=("Apr 1, 2012", "Springfield"))]
    later = post_li(103, 3, 12, "carol", "last words")
    tables = {
        "forum_threads": [("R1", 1000001, URL, "Round one", "Y", None, None, 7, "org")],
        "thread_pages": [("R1", 0, URL, page([]), None, None, OLD), ("R1", 1, URL, page(posts[:1]), 1, 101, OLD),
                         ("R1", 1, URL, page([*posts, later]), 3, 103, NEW)],
        "post_html": [(101, "R1", posts[0]), (102, "R1", posts[1]), (104, "R1", None)],
        "forum_posts": [(101, "alice", 10, "first words", NEW, 1, 1, "R1", 0, 0, 0, 0, f"{URL}#post-101"),
                        (102, "bob", 11, "an answer", NEW, 2, 1, "R1", 0, 0, 0, 0, f"{URL}#post-102")],
        "forum_users": [(10, "alice", "Oldtown", "West", dt.date(2010, 1, 1)), (11, None, None, None, None)],
    }
    for name, (schema, _) in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_fetches_run_from_the_resume_page_to_the_last_known_page(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    resume = {r[0]: r[1:] for r in con.execute(f"SELECT name, resume_page FROM ({K.FETCH_RESUME_POINTS_SQL})").fetchall()}
    html: dict[tuple, str] = {}
    for name, number, text in con.execute("SELECT name, number, html FROM thread_pages ORDER BY fetched_at").fetchall():
        html[name, number] = text or ""
    want = set()
    for name, url in con.execute("SELECT name, url FROM forum_threads WHERE ongoing = 'Y'").fetchall():
        base = re.sub(r"page-\d+/?$", "", url)
        if not base.endswith("/"):
            continue
        first = resume.get(name, (1,))[0]
        shown = re.search(r"Page \d+ of (\d+)", html.get((name, first), ""))
        last = max(first, int(shown[1]) if shown else 1)
        want |= {(name, p, base if p == 1 else f"{base}page-{p}") for p in range(first, last + 1)}
    got = [tuple(r) for r in catalog.plan_page_fetches(spark, root).select("name", "page", "url").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_texts_mark_quoted_lines(spark, store):
    rows = [tuple(r) for r in extraction.render_post_text(spark, store).select("id", "text").collect()]
    text = dict(rows)
    assert text[101].strip() == "first words"
    lines = [x.strip() for x in text[102].splitlines() if x.strip()]
    assert len(lines) == 2 and lines[0].startswith("> ") and lines[0].endswith("first words")
    assert lines[1] == "an answer" and 104 not in text


def test_users_are_filled_from_author_panels(spark, store):
    users = {r["id"]: (r["username"], r["location"], r["joindate"]) for r in jobs.user_backfill(spark, store).collect()}
    assert users == {10: ("alice", "Oldtown", dt.date(2010, 1, 1)), 11: ("bob", "Springfield", dt.date(2012, 4, 1)),
                     12: ("carol", "Townsville", dt.date(2011, 3, 5))}


def test_threads_behind_are_parsed_once(spark, store, scratch):
    first = [tuple(r) for r in jobs.parse_threads_batch(spark, store, f"{scratch}/out").orderBy("id").collect()]
    posts = {r[0]: r for r in first}
    assert list(posts) == [101, 102, 103] and "carol" in posts[103]
    assert spark.read.parquet(f"{store}/forum_posts.parquet").count() == 2
    again = jobs.parse_threads_batch(spark, store, f"{scratch}/out").orderBy("id").collect()
    assert [tuple(r) for r in again] == first


@pytest.mark.parametrize("job", [jobs.thread_digest_job, jobs.write_digests])
def test_digests_hold_their_posts_in_order(spark, store, scratch, job):
    written = [r for r in job(spark, store, f"{scratch}/digests").collect() if r["selection"] == "all_posts"]
    found = spark.read.text(f"{scratch}/digests", wholetext=True).where("selection = 'all_posts'").collect()
    assert len(written) == len(found) == 1 and written[0]["thread_name"] == found[0]["thread_name"] == "R1"
    text = found[0]["value"]
    assert written[0]["chars" if job is jobs.write_digests else "html"] in (text, len(text))
    assert 0 < text.index("first words") < text.index("an answer") < text.index(": 2 posts")
    assert "last words" not in text and "Log in" not in text
