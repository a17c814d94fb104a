"""Extraction queries against plain-Python versions written independently
of the library: a second tag-stack reader over each stored post, and
direct string rules.  They run over the whole stored tables."""

import datetime as dt
import html as H
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from tapline.plans import extraction as XP
from tapline.plans import reports as RP

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
WS = "[\\s\u0085   -     　]"
MONTHS = {m: i + 1 for i, m in enumerate(
    "jan feb mar apr may jun jul aug sep oct nov dec".split())}


def _cls(a):
    return (a.get("class") or "").split()


class Post(HTMLParser):
    """Own text, images and frames of one post, by the rules the queries state."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.text, self.imgs, self.frames = [], [], [], []
        self.body_depth, self.body_done = None, False
        self.author, self.links = None, []

    def _in(self, pred):
        return any(pred(t, a) for t, a in self.stack)

    def _quoted(self):
        return self._in(lambda t, a: t == "div" and "bbCodeQuote" in _cls(a))

    def handle_starttag(self, tag, attrs):
        a = {k: v or "" for k, v in attrs}
        if (tag == "blockquote" and "messageText" in _cls(a) and not self.body_done
                and self.body_depth is None
                and not self._in(lambda t, x: "signature" in _cls(x))):
            self.body_depth = len(self.stack)
        in_body = self.body_depth is not None
        quoted = self._quoted() or (tag == "div" and "bbCodeQuote" in _cls(a))
        if in_body and tag == "img" and ("data-url" in a
                                         or "/community/attachments/" in a.get("src", "")):
            url = a["data-url"] if "data-url" in a else a.get("src")
            self.imgs.append((url, ".gif" in url or "-gif." in url, quoted))
        if in_body and tag == "iframe":
            prov = a.get("data-s9e-mediaembed")
            for t, x in reversed(self.stack[-2:]):
                if not prov and t == "span" and x.get("data-s9e-mediaembed"):
                    prov = x["data-s9e-mediaembed"]
            self.frames.append((a.get("src"), prov, quoted))
        if tag == "a" and self.author is None and self._in(
                lambda t, x: t == "h3" and "userText" in _cls(x)):
            self.author = a.get("href")
        if tag == "a" and "AttributionLink" in _cls(a):
            depth = sum(1 for t, x in self.stack if t == "div" and "bbCodeQuote" in _cls(x))
            self.links.append((a.get("href"), depth))
        if tag not in VOID:
            self.stack.append((tag, a))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                if self.body_depth is not None and len(self.stack) <= self.body_depth:
                    self.body_depth, self.body_done = None, True
                return

    def handle_data(self, d):
        if self.body_depth is not None and not self._quoted():
            self.text.append(d)


def _utrim(s):
    return re.sub(f"^{WS}+|{WS}+$", "", s)


def _provider(src, prov):
    if prov:
        return prov
    if "youtube" in (src or ""):
        return "youtube"
    host = re.sub(r"^[a-z]+://", "", src or "").split("/")[0].split(":")[0]
    host = re.sub(r"^www\.", "", host)
    return host.rsplit(".", 1)[0] if "." in host else host


def _forum_time(s):
    m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}), (\d{4}) at (\d{1,2}):(\d{2}) ([AaPp][Mm])", s or "")
    if not m or m.group(1).lower() not in MONTHS or not 1 <= int(m.group(4)) <= 12 \
            or int(m.group(5)) > 59:
        return None
    hour = int(m.group(4)) % 12 + (12 if m.group(6).lower() == "pm" else 0)
    try:
        return dt.datetime(int(m.group(3)), MONTHS[m.group(1).lower()], int(m.group(2)),
                           hour, int(m.group(5)))
    except ValueError:
        return None


def _collapse(s):
    while True:
        t = s
        while "\n\n\n" in t:
            t = t.replace("\n\n\n", "\n\n")
        t = t.replace("<br/>\n    <br/>\n    <br/>", "<br/>\n    <br/>")
        t = t.replace("<br/>\n<br/>\n<br/>", "<br/>\n<br/>")
        if t == s:
            return s
        s = t


def expected(posts: pd.DataFrame) -> dict[str, list[tuple]]:
    out = {k: [] for k in ("strip_quotes", "extract_images", "extract_embeds",
                           "extract_mentions", "normalize_timestamps",
                           "collapse_blank_lines")}
    for r in posts.itertuples():
        p = Post()
        p.feed(r.html)
        p.close()
        out["strip_quotes"].append((r.id, _utrim("".join(p.text))))
        for i, (url, gif, q) in enumerate(p.imgs):
            out["extract_images"].append((r.id, i + 1, url, gif, q))
        for i, (src, prov, q) in enumerate(p.frames):
            prov = _provider(src, prov)
            url = (src or "").replace("embed/", "watch?v=") if prov == "youtube" else src
            kind = (("gif" if ".gif" in url or "-gif." in url else "pic")
                    if prov in ("imgur", "instagram") else "other")
            out["extract_embeds"].append((r.id, i + 1, prov, url, kind, q))
        content = r.html[max(r.html.find('class="messageContent"'), 0):] \
            if 'class="messageContent"' in r.html else ""
        pos = 0
        for m in re.finditer(r"<a\b[^>]*>", content):
            tag = m.group(0)
            if 'data-user="' in tag and re.search(r'class="[^"]*\busername\b', tag):
                uid, _, name = H.unescape(re.search(r'data-user="([^"]*)"', tag).group(1)) \
                    .partition(", ")
                pos += 1
                out["extract_mentions"].append(
                    (r.id, pos, int(uid) if re.fullmatch(r"-?\d+", uid) else None, name))
        link = re.search(r'<a [^>]*class="datePermalink"[^>]*>(.*?)</a>', r.html, re.S)
        raw = None
        if link:
            abbr = re.search(r"<abbr[^>]*>(.*?)</abbr>", link.group(1), re.S)
            span = re.search(r'<span[^>]*class="DateTime"[^>]*title="([^"]*)"', link.group(1))
            raw = H.unescape(abbr.group(1)) if abbr else (H.unescape(span.group(1))
                                                           if span else None)
        out["normalize_timestamps"].append((r.id, raw, _forum_time(raw)))
        out["collapse_blank_lines"].append((r.id, _collapse(r.html)))
    return out


def _norm(rows):
    return sorted((tuple(None if (isinstance(v, float) and v != v) else v for v in r)
                   for r in rows), key=repr)


def _localize(html: str, same_thread: set) -> str:
    def fix(m):
        tag = m.group(0)
        if not re.search(r'class="[^"]*\bAttributionLink\b', tag):
            return tag
        h = re.search(r'href="goto/post\?id=(\d+)#post-(\d+)"', tag)
        if not h or h.group(1) != h.group(2) or int(h.group(1)) not in same_thread:
            return tag
        return tag.replace(h.group(0), f'href="#{h.group(1)}"')
    return re.sub(r"<a\b[^>]*>", fix, html)


def expected_joined(root: str) -> dict[str, list[tuple]]:
    """Rules that join the markup with other stored tables."""
    html = pd.read_parquet(f"{root}/post_html.parquet")
    posts = pd.read_parquet(f"{root}/forum_posts.parquet")
    parts = pd.read_parquet(f"{root}/participants.parquet")
    enrolled = set(zip(parts.thread_name, parts.user_id))
    ids = {t: set(g.id) for t, g in html.groupby("thread_name")}
    own, media, local = {}, [], []
    for r in html[html.html.notna()].itertuples():
        p = Post()
        p.feed(r.html)
        p.close()
        own[r.id] = _utrim("".join(p.text))
        gifs = sum(1 for _, g, q in p.imgs if g and not q)
        pics = sum(1 for _, g, q in p.imgs if not g and not q)
        other = 0
        for src, prov, q in p.frames:
            if q:
                continue
            prov = _provider(src, prov)
            url = (src or "").replace("embed/", "watch?v=") if prov == "youtube" else src
            if prov in ("imgur", "instagram"):
                gifs, pics = (gifs + 1, pics) if (".gif" in url or "-gif." in url) \
                    else (gifs, pics + 1)
            else:
                other += 1
        media.append((r.id, gifs, pics, other))
        local.append((r.id, _localize(r.html, ids.get(r.thread_name, set()))))
    hints = []
    for r in posts.itertuples():
        text = own.get(r.id, "").lower()
        ok = ("hint" in text or "target" in text) and not pd.isna(r.user_id) \
            and (r.thread_name, r.user_id) in enrolled
        hints.append((r.id, 1 if ok else 0))
    authors = {r.id: r.user_id for r in posts.itertuples() if not pd.isna(r.user_id)}
    graph: dict[tuple, int] = {}
    for r in html[html.html.notna()].itertuples():
        p = Post()
        p.feed(r.html)
        p.close()
        who = re.search(r"members/(?:[^/]*\.)?(-?\d+)/?", p.author or "")
        for href, depth in p.links:
            m = re.fullmatch(r"goto/post\?id=(\d+)#post-(\d+)", href or "")
            if depth != 1 or not who or not m or m.group(1) != m.group(2) \
                    or int(m.group(1)) not in authors:
                continue
            key = (r.thread_name, int(who.group(1)), int(authors[int(m.group(1))]))
            graph[key] = graph.get(key, 0) + 1
    return {"media_counts": media, "localize_quote_links": local, "flag_hints": hints,
            "quote_graph": [k + (v,) for k, v in graph.items()]}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_joined_rules_match_plain_python(spark, data_dir, store):
    from tapline.plans import jobs

    root = f"{data_dir}/{store}"
    want = expected_joined(root)
    for name, fn in (("media_counts", XP.media_counts), ("flag_hints", jobs.flag_hints),
                     ("localize_quote_links", XP.localize_quote_links),
                     ("quote_graph", RP.quote_graph)):
        got = [tuple(r) for r in fn(spark, root).collect()]
        assert _norm(got) == _norm(want[name]), name


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    posts = pd.read_parquet(f"{root}/post_html.parquet")
    return root, expected(posts[posts.html.notna()])


@pytest.mark.parametrize("name", ["strip_quotes", "extract_images", "extract_embeds",
                                  "extract_mentions", "normalize_timestamps",
                                  "collapse_blank_lines"])
def test_matches_plain_python(spark, case, name):
    root, want = case
    got = [tuple(r) for r in getattr(XP, name)(spark, root).collect()]
    assert _norm(got) == _norm(want[name])


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_extract_likes_matches_plain_python(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    pages = pd.read_parquet(f"{root}/like_pages.parquet")
    want = []
    for r in pages.itertuples():
        for item in re.split(r'<li class="[^"]*\bmemberListItem\b[^"]*">', r.html)[1:]:
            who = re.search(r'href="members/(?:[^/"]*\.)?(-?\d+)/?"', item)
            when = re.search(r'<div class="extra">(.*?)</div>', item, re.S)
            raw = re.sub(r"<[^>]*>", "", when.group(1)) if when else None
            want.append((r.post_id, int(who.group(1)) if who else None,
                         _forum_time(H.unescape(raw) if raw else None),
                         r.fetched_at.to_pydatetime()))
    got = [tuple(x) for x in XP.extract_likes(spark, root).collect()]
    assert _norm(got) == _norm(want)


def _date(s):
    m = re.match(r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", s or "")
    if not m or m.group(1).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS[m.group(1).lower()], int(m.group(2)))
    except ValueError:
        return None


def _text(fragment):
    return H.unescape(re.sub(r"<[^>]*>", "", fragment))


def expected_pages_and_profiles(root: str) -> dict[str, list[tuple]]:
    pages = pd.read_parquet(f"{root}/thread_pages.parquet")
    index = []
    for r in pages[(pages.number >= 1) & pages.html.notna()].itertuples():
        nav = re.search(r'<span class="pageNavHeader">\s*Page\s+\d+\s+of\s+(\d+)', r.html)
        items = list(re.finditer(r'<li id="post-(\d+)"', r.html)) \
            if 'class="messageList"' in r.html else []
        num = None
        if items:
            m = re.search(r'class="[^"]*postNumber[^"]*"[^>]*>\s*#\s*(\d+)',
                          r.html[items[-1].start():])
            num = int(m.group(1)) if m else None
        index.append((r.name, r.number, r.fetched_at.to_pydatetime(),
                      int(nav.group(1)) if nav else 1, num,
                      int(items[-1].group(1)) if items else None))
    html = pd.read_parquet(f"{root}/post_html.parquet")
    dates = []
    for r in html[html.html.notna()].itertuples():
        i = r.html.find('class="messageUserInfo"')
        m = re.search(r"<dd>(.*?)</dd>", r.html[i:], re.S) if i >= 0 else None
        raw = _text(m.group(1)) if m else None
        dates.append((r.id, raw, _date(raw)))
    profiles = []
    for r in pd.read_parquet(f"{root}/profile_pages.parquet").itertuples():
        can = re.search(r'<link rel="canonical" href="[^"]*members/[^"]*\.(\d+)/"', r.html)
        name = re.search(r'<h1 class="username"[^>]*>(.*?)</h1>', r.html, re.S)
        addr = re.search(r'<a [^>]*itemprop="address"[^>]*>(.*?)</a>', r.html, re.S)
        info = r.html.find('class="section infoBlock"')
        joined = None
        for d in (re.findall(r"<dd>(.*?)</dd>", r.html[info:], re.S) if info >= 0 else []):
            if ", 20" in _text(d) and ":" not in _text(d):
                joined = _date(_text(d))
                break
        profiles.append((int(can.group(1)) if can else None,
                         _text(name.group(1)) if name else None,
                         _text(addr.group(1)) if addr else None, joined))
    return {"index_pages": index, "normalize_dates": dates, "extract_profiles": profiles}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_pages_and_profiles_match_plain_python(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    want = expected_pages_and_profiles(root)
    for name in want:
        got = [tuple(r) for r in getattr(XP, name)(spark, root).collect()]
        assert _norm(got) == _norm(want[name]), name


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_extract_posts_matches_plain_python(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    pages = pd.read_parquet(f"{root}/thread_pages.parquet")
    pages = pages[pages.number >= 1].sort_values("fetched_at").groupby(
        ["name", "number"]).tail(1)
    want = []
    for r in pages[pages.html.notna()].itertuples():
        if 'class="messageList"' not in r.html:
            continue
        items = list(re.finditer(r'<li id="post-(\d+)"', r.html))
        for i, m in enumerate(items):
            seg = r.html[m.start():items[i + 1].start() if i + 1 < len(items) else None]
            n = re.search(r'class="[^"]*postNumber[^"]*"[^>]*>\s*#\s*(\d+)', seg)
            num = int(n.group(1)) if n else None
            want.append((int(m.group(1)), r.name, num, None if num is None else (num - 1) // 20 + 1))
    got = [tuple(x) for x in XP.extract_posts(spark, root)
           .select("id", "thread_name", "num", "thread_page").collect()]
    assert _norm(got) == _norm(want)


def _mentions(segment):
    content = segment.find('class="messageContent"')
    if content < 0:
        return []
    tags = re.findall(r"<a [^>]*data-user=\"[^\"]*\"[^>]*>", segment[content:])
    return [H.unescape(re.search(r'data-user="([^"]*)"', t).group(1)) for t in tags
            if re.search(r'class="[^"]*\busername\b', t)]


def expected_first_pages(root: str) -> dict[str, list[tuple]]:
    pages = pd.read_parquet(f"{root}/thread_pages.parquet")
    first = pages[pages.number == 1].sort_values("fetched_at").groupby("name").tail(1)
    rosters = []
    for r in first[first.html.notna()].itertuples():
        if 'class="messageList"' not in r.html:
            continue
        items = list(re.finditer(r'<li id="post-(\d+)"', r.html))
        best = None
        for i, m in enumerate(items):
            ms = _mentions(r.html[m.start():items[i + 1].start() if i + 1 < len(items) else None])
            pid = int(m.group(1))
            if len(ms) > 8 and (best is None or (len(ms), -pid) > (best[1], -best[0])):
                best = (pid, len(ms), ms)
        seen, pos = set(), 0
        for x in (best[2] if best else []):
            uid, _, name = x.partition(", ")
            uid = int(uid) if re.fullmatch(r"-?\d+", uid) else None
            if uid in (-1, 3611):
                continue
            pos += 1
            if uid not in seen:
                seen.add(uid)
                rosters.append((r.name, uid, name, pos, best[0]))
    titled = pages[(pages.number == 1) & pages.html.notna()]
    titled = titled[titled.html.str.contains('class="titleBar"', regex=False)]
    threads = []
    for r in titled.sort_values("fetched_at").groupby("name").tail(1).itertuples():
        can = re.search(r'<link rel="canonical" href="[^"]*\.(\d+)/"', r.html)
        bar = r.html[r.html.find('class="titleBar"'):]
        bar = bar[:bar.find("</div>")]
        org = re.search(r'<a href="([^"]*)"[^>]*class="username"[^>]*>(.*?)</a>', bar)
        oid = re.search(r"members/(?:[^/]*\.)?(\d+)/", org.group(1)) if org else None
        abbr = re.search(r"<abbr[^>]*>(.*?)</abbr>", bar)
        span = re.search(r'<span class="DateTime" title="([^"]*)"', bar)
        raw = H.unescape(abbr.group(1)) if abbr else (H.unescape(span.group(1)) if span else None)
        threads.append((r.name, int(can.group(1)) if can else None,
                        H.unescape(org.group(2)) if org else None,
                        int(oid.group(1)) if oid else None, _date(raw)))
    return {"detect_rosters": rosters, "extract_threads": threads}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_first_pages_match_plain_python(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    want = expected_first_pages(root)
    for name in want:
        got = [tuple(r) for r in getattr(XP, name)(spark, root).collect()]
        assert _norm(got) == _norm(want[name]), name


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_distinct_authors_matches_grouped_sightings(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    sightings = XP.extract_authors(spark, root).toPandas()
    want: dict[tuple, tuple] = {}
    for r in sightings.itertuples():
        key = tuple(None if pd.isna(x) else x for x in (r.id, r.username, r.joindate, r.location))
        first, n = want.get(key, (r.post_id, 0))
        want[key] = (min(first, r.post_id), n + 1)
    got = [tuple(x) for x in XP.distinct_authors(spark, root).collect()]
    assert _norm(got) == _norm([k + v for k, v in want.items()])


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_merge_users_matches_row_rules(spark, data_dir, store):
    from tapline.plans import jobs

    root = f"{data_dir}/{store}"
    users = pd.read_parquet(f"{root}/forum_users.parquet")
    seen = {r.id: r for r in XP.extract_profiles(spark, root).toPandas().itertuples()
            if not pd.isna(r.id)}
    want = []
    for u in users.itertuples():
        s = seen.get(u.id)
        complete = not pd.isna(u.username) and not pd.isna(u.joindate)
        if s is None or complete:
            want.append((u.id, u.username, u.location, u.region, u.joindate))
        else:
            loc = s.location if not pd.isna(s.location) else u.location
            want.append((u.id, s.username, loc, u.region, s.joindate))
    stored = set(users.id)
    want += [(s.id, s.username, s.location, None, s.joindate)
             for i, s in seen.items() if i not in stored]
    got = [tuple(x) for x in jobs.merge_users(spark, root).collect()]
    assert _norm(got) == _norm(want)
