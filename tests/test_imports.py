"""Typing old records and finding edits, on small made-up rows."""

import datetime as dt
import os
import random

from tapline import schemas as T
from tapline.operators import edits, typed
from tapline.plans import jobs
from tapline.sources.keyed import KeyedStore
from tests.helpers import page, post_li, quote


def test_each_value_is_judged_by_itself(spark, scratch):
    records = [
        (1, "forum_posts", '{"id": "+007", "num": 2147483648, "thread_page": 12.0, "username": 1.50, "text": "", "timestamp": " 2018-01-02 03:04 ", "nope": null}'),
        (2, "forum_threads", '{"thread_id": 5, "start_date": "2018-02-30", "end_date": "2018-02-28", "ongoing": null, "id": 6}'),
        (3, "forum_likes", '{"post_id": 1, "user'), (4, "forum_likes", None), (5, "forum_likes", "[1]"),
        (6, "forum_likes", '{"post_id": 9007199254740993, "user_id": true, "timestamp": "2018-01-02 25:00"}')]
    spark.createDataFrame(records, T.OLD_STORE).write.parquet(f"{scratch}/in/old_store.parquet")
    cells = jobs.migrate_store(spark, f"{scratch}/in", f"{scratch}/out")
    got = {(r["id"], r["col"], r["old"]): (r["value"], r["fits"]) for r in cells.collect()}
    assert got == {
        (1, "id", "+007"): ("7", True), (1, "num", "2147483648"): (None, False), (1, "thread_page", "12.0"): (None, False),
        (1, "username", "1.50"): ("1.50", True), (1, "text", ""): ("", True),
        (1, "timestamp", " 2018-01-02 03:04 "): ("2018-01-02 03:04:00", True), (1, "nope", None): (None, False),
        (2, "id", "5"): ("5", True), (2, "start_date", "2018-02-30"): (None, False), (2, "end_date", "2018-02-28"): ("2018-02-28", True),
        (2, "ongoing", None): (None, True), (2, "id", "6"): (None, False),
        (3, None, records[2][2]): (None, False), (4, None, None): (None, False), (5, None, "[1]"): (None, False),
        (6, "post_id", "9007199254740993"): ("9007199254740993", True), (6, "user_id", "true"): (None, False),
        (6, "timestamp", "2018-01-02 25:00"): (None, False)}
    ks = KeyedStore(spark, f"{scratch}/out")
    post = ks.read("forum_posts").first()
    assert ks.read("forum_posts").schema == T.POSTS
    assert (post["id"], post["num"], post["timestamp"], post["text"]) == (7, None, dt.datetime(2018, 1, 2, 3, 4), "")
    assert [tuple(r) for r in ks.read("forum_likes").collect()] == [(9007199254740993, None, None)]
    assert ks.read("misfits").count() == sum(not fits for _, fits in got.values())


def test_numbers_stay_as_written():
    assert [c["old"] for c in typed.read_cells('{"a": 1.10, "b": 1e3, "c": -0, "d": {"x": 1.0}, "e": "\\ud83d"}')][:3] == ["1.10", "1e3", "-0"]
    assert typed.read_cells('{"a": NaN}') is None and typed.read_cells("{}") == []


def test_common_words_equal_the_usual_table():
    r = random.Random(3)
    for _ in range(300):
        a, b = (["xyz"[r.randrange(3)] for _ in range(r.randint(0, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        assert edits.common_words(a, b) == row[-1]


def test_edits_between_snapshots(spark):
    day = [dt.datetime(2019, 1, d) for d in range(1, 9)]

    def shot(number, at, *bodies):
        return ("R", number, page([post_li(i, i, body=b) for i, b in bodies]), at)

    rows = [shot(1, day[0], (1, "a hint for you"), (2, "")), shot(1, day[1], (1, quote("x", 9, "q") + "a  hint\nfor you"), (2, "new")),
            shot(1, day[2], (1, "for me a hint"), (2, "new")), shot(2, day[2], (1, "a hint for us")), ("R", 1, None, day[3]),
            shot(0, day[4], (1, "template"))]
    got = edits.post_edits(spark.createDataFrame(rows, "name string, number int, html string, fetched_at timestamp_ntz"))
    assert sorted((r["post_id"], r["fetched_at"], r["old_text"], r["new_text"], r["removed"], r["added"]) for r in got.collect()) == [
        (1, day[2], "a hint for you", "a hint for us", 1, 1), (2, day[1], "", "new", 0, 1)]
