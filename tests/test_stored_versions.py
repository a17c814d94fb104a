"""Rewrites and stores on small hand-made rows."""

import os

import pytest

from tapline import schemas as T
from tapline.operators import contests, rewrite
from tapline.sources.keyed import KeyedStore


def test_guesses_follow_the_given_range(spark):
    posts = spark.createDataFrame([(1, "5 9999 12345 40000 50001 +007 99999999999999999999")], "id long, text string")
    for c in ("username", "timestamp", "thread_page", "thread_name"):
        posts = posts.selectExpr("*", f"cast(null as string) as {c}")
    found = contests.extract_guesses(posts, 1, 50_000)
    assert [r["guess"] for r in found.orderBy("order").collect()] == [5, 9999, 12345, 40000, 7]


def test_guesses_are_32_bit_numbers(spark):
    with pytest.raises(ValueError):
        contests.extract_guesses(spark.createDataFrame([], T.POSTS), hi=10**10)


def test_urls_are_escaped_in_markup(spark):
    html = '<div class="messageContent"><blockquote class="messageText"><img src="x" data-url="http://h.test/a.png?x=1&amp;copy=2"/></blockquote></div>'
    got = rewrite.inline_media_links(spark.createDataFrame([(1, html)], "id long, html string")).first()["html"]
    assert "http://h.test/a.png?x=1&amp;copy=2\n<img" in got and "&copy" not in got


def test_each_list_keeps_matching_tags(spark):
    html = '<ol><li>a<ol class="x"><li>b</li></ol></li></ol><ol>c</ol>'
    got = rewrite.normalize_post_markup(spark.createDataFrame([(1, html)], "id long, html string")).first()["html"]
    assert '<ul><li>a<ol class="x"><li>b</li></ol></li></ul><ul>c</ul>' in got


def test_a_link_without_target_leaves_the_post(spark):
    html = '<li id="post-1"><a class="LbTrigger"><img src="t.png"/></a> text</li>'
    got = rewrite.expand_thumbnails(spark.createDataFrame([(1, html)], "id long, html string")).first()["html"]
    assert got == html


def test_a_rerun_reads_back_its_own_rows(spark, scratch):
    store = KeyedStore(spark, scratch)
    for value in ("old", "new", "newest"):
        store.write("t", spark.createDataFrame([(value,)], "v string"))
        assert store.read("t").first()["v"] == value


def test_a_broken_commit_log_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/_commits")
    with open(f"{scratch}/_commits/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        KeyedStore(spark, scratch).read("t")
