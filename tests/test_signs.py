"""Names in hint posts, signs of senders, completed rosters and the audit of
posts, against plain Python on the stored tables or on small made-up rows."""

import datetime as dt
import re

from tapline import schemas as T
from tapline.operators import quality as Q
from tapline.operators import signs as N
from tapline.plans import jobs
from tapline.sources.tables import Store
from tests.helpers import mention, post_li, quote


def test_names_stand_whole_and_outside_tags(spark):
    body = ("HINT for KARO's  and big<br />ben, not karos " + mention(3, "tag ged") + " x.y "
            + quote("q", 9, "quoted"))
    posts = spark.createDataFrame([(1, "alice", 10, None, None, 1, 1, "R", 0, 0, 0, 0, "u")], T.POSTS)
    html = spark.createDataFrame([(1, "R", post_li(1, 1, body=body))], T.POST_HTML)
    chat = spark.createDataFrame([(7, "R", 2, post_li(7, 1, body="my target: ben_ (!!)")), (8, "R", None, None)],
                                 T.ROUND_CHAT)
    names = {2: "Karo", 3: "tag ged", 4: " Big  Ben", 5: "ben", 6: "quoted", 7: "  ", 8: "x.y", 9: "karo",
             10: "alice", 11: "!!", 12: "for karo"}
    people = spark.createDataFrame([("R", i, n) for i, n in names.items()],
                                   "thread_name string, user_id bigint, username string")
    got = {(r["post_id"], r["user_id"], r["username"]) for r in N.hint_names(posts, html, chat, people).collect()}
    assert got == {(1, i, names[i]) for i in (2, 4, 5, 8, 9, 12)} | {(7, 11, "!!")}


def test_names_match_a_search_of_every_name(spark, data_dir):
    s = Store(spark, f"{data_dir}/sf0.1")
    people = s.participants.select("thread_name", "user_id", "username").collect()
    want = set()
    for h in N.hint_posts(s.forum_posts, s.post_html, s.round_chat, s.participants).collect():
        for t, uid, name in people:
            plain = " ".join(name.lower().split())
            if t == h["thread_name"] and plain and any(
                    re.search(rf"(?<!\w){re.escape(plain)}(?!\w)", " ".join(part.lower().split()))
                    for part in h["p"]["untagged"]):
                want.add((h["id"], uid))
    got = [(r["post_id"], r["user_id"]) for r in jobs.hint_names(spark, f"{data_dir}/sf0.1").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_sender_signs_count_posts_once(spark):
    def li(pid, uid, body):
        return post_li(pid, 1, user_id=uid, body=body)

    rows = [(1, 1, "hello"), (2, 2, "hint " + mention(1, "one") + " one one" + quote("one", 1, "x") + quote("one", 1, "y")),
            (3, 3, quote("two", 2, quote("one", 1, "inner"))), (4, 4, "target one")]
    posts = spark.createDataFrame([(i, f"u{u}", u, None, None, 1, 1, "R", 0, 0, 0, 0, "u") for i, u, _ in rows],
                                  T.POSTS)
    html = spark.createDataFrame([(i, "R", li(i, u, b)) for i, u, b in rows], T.POST_HTML)
    chat = spark.createDataFrame([(9, "R", 2, li(9, 2, "target: one"))], T.ROUND_CHAT)
    likes = spark.createDataFrame([(1, 3, None), (1, 4, None), (2, 1, None), (1, 1, None)], T.LIKES)
    # Member 4 has a known target (2), so 2 has a known sender.
    people = spark.createDataFrame(
        [("R", 1, "one", None, None, None), ("R", 2, "two", None, None, None),
         ("R", 3, "three", None, None, None), ("R", 4, "four", None, 2, None)],
        "thread_name string, user_id bigint, username string, sender_id bigint, target_id bigint, my_sender string")
    hints = N.hint_posts(posts, html, chat, people)
    got = {tuple(r)[1:] for r in N.sender_signs(posts, html, likes, people, hints).collect()}
    assert got == {(1, 2, 2, 1, 0), (1, 3, 0, 0, 1)}


def test_audit_lists_each_difference(spark):
    t = dt.datetime(2019, 1, 2, 3, 4)

    def row(i, thread="R", num=1, name="a", time=t):
        return (i, thread, num, 1, 10, name, time)

    cols = "id bigint, thread_name string, num int, thread_page int, user_id bigint, username string, timestamp timestamp_ntz"
    posts = spark.createDataFrame([row(1), row(2, name="b", time=None), row(4), row(6), row(5, "S")], cols)
    best = spark.createDataFrame([row(1), row(2), row(3), row(5, "S")], cols)
    shown = spark.createDataFrame([("R", 1, 1), ("R", 1, 2), ("R", 1, 3), ("R", 1, 5), ("S", 1, 5)],
                                  "src_name string, src_number int, id bigint")
    got = {tuple(r) for r in Q.audit_posts(posts, shown, best).collect()}
    assert got == {(2, "username", "R", "b", "a"), (2, "timestamp", "R", None, "2019-01-02 03:04:00"),
                   (3, "id", "R", None, "3"), (4, "id", "R", "4", None)}
