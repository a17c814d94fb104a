"""Markup rewrites on small made-up posts and pages, checked by content."""

import datetime as dt

from tapline import schemas as T
from tapline.operators import digest as D
from tapline.operators import rewrite as W
from tests.helpers import page, post_li


def _html(spark, *bodies):
    return spark.createDataFrame([(i + 1, "R", b) for i, b in enumerate(bodies)], T.POST_HTML)


def _out(df, col="html"):
    return {r["id"]: r[col] for r in df.collect()}


def test_equal_wrappers_get_their_own_urls(spark):
    frame = '<span data-s9e-mediaembed="youtube"><iframe src="https://m.test/embed/{}"></iframe></span>'
    image = '<img src="s" data-url="https://m.test/é.jpg" />'
    body = "ü " + frame.format(1) + image + frame.format(2) + image
    done = _out(W.inline_media_links(_html(spark, post_li(1, 1, body=body), post_li(2, 2))))
    want = ("ü [other] https://m.test/watch?v=1\n" + frame.format(1) + "https://m.test/é.jpg\n" + image
            + "[other] https://m.test/watch?v=2\n" + frame.format(2) + "https://m.test/é.jpg\n" + image)
    assert done[1] == post_li(1, 1, body=want) and done[2] == post_li(2, 2)


def test_thumbnails_need_a_target_and_an_image(spark):
    good = '<a class="LbTrigger" href="attachments/a.1/"><img src="t.jpg" /></a>'
    kept = '<a class="LbTrigger"><img src="t.jpg" /></a><a class="LbTrigger" href="x">text</a>'
    done = _out(W.expand_thumbnails(_html(spark, post_li(1, 1, body=good + kept)), base="https://f.test/"))
    full = ('<img src="https://f.test/attachments/a.1/" class="bbCodeImage" '
            'data-url="https://f.test/attachments/a.1/" />')
    assert done[1] == post_li(1, 1, body=full + kept)


def test_only_bare_lists_become_bullets(spark):
    text = '<ol><li>a<ol class="x"><li>b</li></ol></li></ol>'
    assert _out(W.normalize_post_markup(_html(spark, text)))[1] == (
        '<section class="post" id="1"><ul><li>a<ol class="x"><li>b</li></ol></li></ul></section>')


def test_cards_lose_nested_parts_and_keep_text_escaped(spark):
    place = '<a itemprop="address">&lt;b&gt;Spot</a>'
    li = post_li(1, 1, dds=("Mar 5, 2011", place)).replace(
        '<div class="privateControls">', '<div class="privateControls"><strong class="newIndicator">New</strong>')
    posts = spark.createDataFrame([(1, "alice", 10, "t", dt.datetime(2018, 1, 2), 1, 1, "R", 0, 0, 0, 0, "u")],
                                  T.POSTS)
    html = _html(spark, li)
    card = _out(D.render_post_cards(html, html, posts, None), "card")[1]
    for gone in ("messageMeta", "newIndicator", "avatarHolder", "userTitle", "likes-post-", "<b>"):
        assert gone not in card
    assert "<dd>&lt;b&gt;Spot</dd>" in card and "hello" in card and "2018-01-02 00:00:00" in card


def _pages(spark, *rows):
    return spark.createDataFrame([("R", n, "u", h, None, None, dt.datetime(2019, 1, d)) for n, h, d in rows],
                                 T.PAGES)


def test_pages_lose_notices_and_ads(spark):
    html = W.clean_pages(_pages(spark, (1, page([post_li(1, 1)]), 1))).first()["html"]
    assert "Notices" not in html and "adsbygoogle" not in html and "enable_page_level_ads: false" in html
    assert post_li(1, 1) in html


def test_a_later_error_page_does_not_cost_the_shell(spark):
    pages = _pages(spark, (1, page([post_li(1, 1)], 1, 2), 1), (1, "<html>Oops</html>", 2), (3, "x", 1))
    shell = W.build_page_shells(pages).collect()
    assert len(shell) == 1 and shell[0]["max_page"] == 3
    html = shell[0]["html"]
    assert f'id="messageList">{W.SHELL_SLOT}</ol>' in html and "Page 1 of 3" in html
    for gone in ("post-1", "<header>", "loginBar", "quickReply", "quick navigation", "Notices"):
        assert gone not in html


def test_digest_parts_hold_every_card_in_order(spark):
    rows = [("all", "R", i, (i - 1) // 2 + 1, (i,)) for i in range(1, 8)]
    sel = spark.createDataFrame(rows, "selection string, thread_name string, id bigint, thread_page int, "
                                      "ord struct<id: bigint>")
    cards = spark.createDataFrame([(i, f"[{i}]") for i in range(1, 8)], "id bigint, card string")
    shells = spark.createDataFrame([("R", f"<x>{W.SHELL_SLOT}</x>")], "name string, html string")
    parts = {r["part"]: r for r in D.build_digests(sel, cards, shells, pages_per_part=2).collect()}
    assert {p: r["posts"] for p, r in parts.items()} == {1: 4, 2: 3}
    assert parts[1]["html"].startswith("<x>[1]\n[2]\n[3]\n[4]<p") and "4 posts" in parts[1]["html"]
    assert parts[2]["html"].startswith("<x>[5]\n[6]\n[7]<p") and parts[2]["html"].endswith("</x>")
