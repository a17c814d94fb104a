"""The markup readers on small made-up posts and pages."""

from tapline.functions.markup import POST_FIELDS, PAGE_FIELDS, read_likes, read_page, \
    read_post, read_profile
from tests.helpers import mention, page, post_li, quote


def post(**kw):
    return dict(zip(POST_FIELDS, read_post(post_li(**kw))))


def test_author_panel_and_time():
    p = post(pid=5, num=3, user_id=42, name="b&b", dds=("Mar 5, 2011", " Spot, NV "))
    assert p["author_href"] == "members/b&b.42/"
    assert p["author_name"] == "b&b"
    assert p["panel"] == ["Mar 5, 2011", " Spot, NV "]
    assert p["number_text"] == "#3"
    assert p["time_abbr"] == "Mar 6, 2018 at 12:05 AM"


def test_span_time_and_edit_time_ignored():
    p = post(pid=1, num=1, time="Feb 2, 2017 at 1:00 PM", time_form="span",
             edited="Feb 3, 2017 at 9:00 AM")
    assert p["time_abbr"] is None
    assert p["time_title"] == "Feb 2, 2017 at 1:00 PM"


def test_own_text_drops_nested_quotes_and_signature():
    body = "mine " + quote("x", 1, "outer " + quote("y", 2, "inner hint")) + " tail &amp; more"
    p = post(pid=3, num=2, body=body, signature="sig target")
    assert p["own_text"] == "mine  tail & more"
    assert "inner" not in p["own_text"] and "sig" not in p["own_text"]
    assert "> x said:" in p["quoted_text"]
    assert "Click to expand" not in p["quoted_text"]


def test_images_embeds_and_quoted_flags():
    body = ('<img src="styles/smilie.png" class="mceSmilie" alt=":)" />'
            '<img src="https://m.test/i/a.gif" data-url="https://m.test/i/a.gif" />'
            '<img src="https://forum.example.test/community/attachments/b-gif.12/" />'
            + quote("q", 9, '<img src="https://m.test/i/c.jpg" data-url="https://m.test/i/c.jpg" />')
            + '<span data-s9e-mediaembed="imgur" style="x"><span><iframe src="https://m.test/imgur/z">'
              '</iframe></span></span>'
            + '<iframe src="https://www.clips.example.test/v/1"></iframe>')
    p = post(pid=4, num=1, body=body,
             signature='<img src="https://m.test/sig.gif" data-url="https://m.test/sig.gif" />')
    srcs = [(i[0], i[1], i[2]) for i in p["images"]]
    assert srcs == [("styles/smilie.png", None, False),
                    ("https://m.test/i/a.gif", "https://m.test/i/a.gif", False),
                    ("https://forum.example.test/community/attachments/b-gif.12/", None, False),
                    ("https://m.test/i/c.jpg", "https://m.test/i/c.jpg", True)]
    assert [(e[0], e[1], e[2]) for e in p["embeds"]] == [
        ("https://m.test/imgur/z", "imgur", False),
        ("https://www.clips.example.test/v/1", None, False)]
    source = post_li(pid=4, num=1, body=body)
    assert source[p["embeds"][0][3]:].startswith('<span data-s9e-mediaembed="imgur"')


def test_mentions_in_order_with_repeats_and_quotes():
    body = mention(7, "ann") + quote("z", 3, mention(8, "bo")) + mention(7, "ann")
    p = post(pid=6, num=1, body=body)
    assert p["mentions"] == ["7, ann", "8, bo", "7, ann"]


def test_page_split_keeps_list_items_inside_posts():
    inner = "<ul><li>one<li>two</ul><ol><li>x</li></ol>"
    posts = [post_li(pid=10, num=1, body=inner), post_li(pid=11, num=2)]
    html = page(posts, 1, 3)
    pg = dict(zip(PAGE_FIELDS, read_page(html)))
    assert [(p[0], p[2]) for p in pg["posts"]] == [("10", "#1"), ("11", "#2")]
    assert pg["posts"][0][1] == posts[0] and pg["posts"][1][1] == posts[1]
    assert pg["nav"] == "Page 1 of 3"
    assert pg["canonical"].endswith(".1000001/")
    assert pg["starter_name"] == "org" and pg["start_title"].startswith("Oct 27, 2018")
    assert pg["last_post"] == ("11", "#2")
    assert len(pg["notices"]) == 1 and len(pg["chrome"]) == 4
    assert html[pg["list_start"]:pg["list_end"]] == "".join(posts)


def test_unclosed_post_item_closed_by_next_post():
    a = post_li(pid=1, num=1)[:-len("</li>")]
    b = post_li(pid=2, num=2)
    pg = dict(zip(PAGE_FIELDS, read_page(page([a, b]))))
    assert [p[0] for p in pg["posts"]] == ["1", "2"]


def test_error_page_has_no_list():
    pg = dict(zip(PAGE_FIELDS, read_page("<html><body><div class='errorOverlay'>Oops"
                                         "</div></body></html>")))
    assert pg["has_list"] is False and pg["posts"] == []


def test_likes_and_profiles():
    likes = ('<ol><li class="primaryContent memberListItem"><a href="members/a.5/">x</a>'
             '<div class="extra"><abbr>Jun 3, 2017 at 4:55 PM</abbr></div></li>'
             '<li class="primaryContent memberListItem"><a href="members/9/">y</a>'
             '<div class="extra">junk</div></li></ol>')
    assert read_likes(likes) == [("members/a.5/", "Jun 3, 2017 at 4:55 PM"), ("members/9/", "junk")]
    prof = ('<link rel="canonical" href="https://f.test/members/a-b.12/" /><h1 class="username">A B'
            '</h1><div class="section infoBlock"><dl><dd>Today at 1:00 PM</dd></dl>'
            '<dl><dd>Apr 1, 2015</dd></dl><dl><dd><a itemprop="address">Here</a></dd></dl></div>')
    assert read_profile(prof) == ("https://f.test/members/a-b.12/", "A B", "Here",
                                  ["Today at 1:00 PM", "Apr 1, 2015", "Here"])
