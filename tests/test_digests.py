"""Refreshed and requested digests: what they hold, and what a rerun leaves alone."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapline import schemas as T
from tapline.operators import selections as S
from tapline.operators.own_queries import OwnQueries
from tapline.plans import digests
from tapline.sources.keyed import KeyedStore
from tapline.sources.tables import Store


def _documents(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/html/run=*/*/*/*/*.txt")}


def test_refresh_rewrites_only_changed_documents(spark, data_dir, scratch):
    s, out = Store(spark, f"{data_dir}/sf0.01"), f"{scratch}/out"
    for name in T.TABLES:
        s.table(name).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    index = {(r["thread_name"], r["selection"]): r for r in digests.refresh_digests(spark, f"{scratch}/in", out).collect()}
    ks = KeyedStore(spark, out)
    selected, first = ks.read("selected"), _documents(out)
    assert sum(r["posts"] for r in index.values()) == selected.count() and sum(r["added"] for r in index.values()) > 0
    before = S.select_all_posts(s.forum_posts, s.post_html).count()
    assert sum(r["posts"] - r["added"] + r["gone"] for k, r in index.items() if k[1] == "all posts") == before
    page = ks.read("index").first()["html"]
    assert len(first) == page.count("<li>") == selected.select("thread_name", "selection", "part").distinct().count()
    # nothing new: no document is written
    assert {tuple(r) for r in digests.refresh_digests(spark, f"{scratch}/in", out).collect()} == {tuple(r) for r in index.values()}
    assert _documents(out) == first


def test_requests_hold_their_selection(spark, data_dir, scratch):
    s = Store(spark, f"{data_dir}/sf0.01")
    thread = s.forum_posts.groupBy("thread_name").count().orderBy(F.desc("count")).first()[0]
    other = "SELECT thread_name, id FROM forum_posts ORDER BY id DESC"
    asked = [(1, thread.upper(), "all posts", None), (2, thread, "possible senders", None), (3, thread, "own query", other + ";"),
             (4, "nowhere", "all posts", None), (5, None, "all posts", None), (6, thread, "best of", None), (7, thread, "own query", None),
             (8, thread, "own query", "DELETE FROM forum_posts"), (9, thread, "own query", f"{other}; {other}"),
             (10, thread, "own query", "SELECT id FROM forum_posts"), (11, thread, "own query", f"SELECT thread_name, id FROM forum_posts WHERE 1 / (id - id) = 1"),
             (12, thread, "own query", f"SELECT '{thread}' AS thread_name, -5 AS id")]
    for name in set(T.TABLES) - {"digest_requests"}:
        s.table(name).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    spark.createDataFrame(asked, T.DIGEST_REQUESTS).write.parquet(f"{scratch}/in/digest_requests.parquet")
    rows = digests.requested_digests(spark, f"{scratch}/in", f"{scratch}/out").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["request_id"], r["position"] or 0)):
        got.setdefault(r["request_id"], []).append(r["post_id"] or r["problem"])
    of = F.col("thread_name") == thread
    every = sorted(r["id"] for r in S.select_all_posts(s.forum_posts, s.post_html).where(of).collect())
    hints = S.select_candidate_hints(s.forum_posts, s.post_html, s.participants).where(of).collect()
    by_name = [r["id"] for r in sorted(hints, key=lambda r: (r["username"].encode(), r["id"]))]
    assert got == {1: every, 2: by_name or ["no posts"], 3: every[::-1], 4: ["unknown thread"], 5: ["unknown thread"],
                   6: ["unknown selection"], **{i: ["bad query"] for i in range(7, 12)}, 12: ["no posts"]}
    documents = KeyedStore(spark, f"{scratch}/out").read("documents")
    assert {int(r["selection"]) for r in documents.collect()} == {r["request_id"] for r in rows if r["post_id"]}


@pytest.mark.parametrize("sql", [
    "DROP TABLE forum_posts", "INSERT INTO forum_posts SELECT * FROM forum_posts", "SELECT 1) AS x; DROP VIEW forum_posts",
    "SELECT reflect('java.lang.System', 'getenv', 'HOME') AS thread_name, 1 AS id", "SELECT thread_name, id FROM forum_post",
    "SELECT thread_name, id FROM parquet.`{root}/round_chat.parquet`", "SELECT p.*, q.* FROM forum_posts p, forum_posts q", "SET a = b", ""])
def test_own_queries_only_read_the_stored_tables(spark, data_dir, sql):
    queries = OwnQueries(spark, f"{data_dir}/sf0.01")
    with pytest.raises((PySparkException, ValueError)):
        queries.run(sql.replace("{root}", f"{data_dir}/sf0.01"))
    assert queries.run("WITH p AS (SELECT * FROM forum_posts) SELECT * FROM p -- all").count() > 0
