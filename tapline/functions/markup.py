"""Event-based readers for forum markup.

Forum pages are untidy HTML: quotes nest, posts contain their own lists and
tags are sometimes left open, so regular expressions cannot split them
reliably.  Each reader here makes one pass with the standard library's
``html.parser`` and a stack of open elements, and returns plain Python
values (strings, lists of tuples).  Typing, classifying and counting happen
afterwards in Spark expressions; these readers only find things.

They are called on Arrow batches by :mod:`tapline.operators.parse`.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content, so they are never pushed on the stack.
VOID = frozenset("area base br col embed hr img input link meta param source "
                 "track wbr".split())


def _classes(attrs: dict) -> set[str]:
    return set((attrs.get("class") or "").split())


class _Reader(HTMLParser):
    """HTMLParser with a stack of open elements and source offsets.

    Each stack entry is ``[tag, attrs, marks, start_offset]``.  ``marks`` is
    a set of labels a subclass attaches when the element opens (see
    ``open_marks``); ``self.inside(label)`` tells whether any open element
    carries it.  An end tag closes the nearest open element of that name and
    everything opened after it; a stray end tag is ignored.  As in HTML, an
    ``li`` start tag closes an ``li`` still open in the same list.
    ``on_end`` receives the source span of the closed element.
    """

    def __init__(self, text: str):
        super().__init__(convert_charrefs=True)
        self.text = text
        self.stack: list[list] = []
        self.counts: dict[str, int] = {}
        self._line_starts: list[int] | None = None

    # -- hooks for subclasses ------------------------------------------
    def open_marks(self, tag: str, attrs: dict) -> set:
        return set()

    def on_start(self, tag: str, attrs: dict, raw: str) -> None:
        pass

    def on_end(self, tag: str, attrs: dict, marks: set, start: int, end: int) -> None:
        pass

    # -- machinery -------------------------------------------------------
    def inside(self, label: str) -> bool:
        return self.counts.get(label, 0) > 0

    def _pos(self) -> int:
        if self._line_starts is None:
            starts, i = [0], self.text.find("\n")
            while i >= 0:
                starts.append(i + 1)
                i = self.text.find("\n", i + 1)
            self._line_starts = starts
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _pop_to(self, index: int, end: int, own_end: int) -> None:
        while len(self.stack) > index:
            tag, attrs, marks, start = self.stack.pop()
            for m in marks:
                self.counts[m] -= 1
            self.on_end(tag, attrs, marks, start,
                        own_end if len(self.stack) == index else end)

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        raw = self.get_starttag_text() or ""
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t in ("ul", "ol"):
                    break
                if t == "li":
                    here = self._pos()
                    self._pop_to(i, here, here)
                    break
        self.on_start(tag, a, raw)
        if tag in VOID:
            return
        marks = self.open_marks(tag, a)
        for m in marks:
            self.counts[m] = self.counts.get(m, 0) + 1
        self.stack.append([tag, a, marks, self._pos() if self.track else 0])

    track = False  # subclasses that need element spans set this

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                here = self._pos() if self.track else 0
                close = self.text.find(">", here) if self.track else -1
                own_end = len(self.text) if close < 0 else close + 1
                self._pop_to(i, here, own_end)
                return

    def run(self):
        self.feed(self.text)
        self.close()
        self._pop_to(0, len(self.text), len(self.text))
        return self


# --------------------------------------------------------------------------
# One post: an ``li#post-N`` element as stored in post_html.
# --------------------------------------------------------------------------

class PostReader(_Reader):
    """Collects the parts of one post that the extraction jobs need.

    All text has entities decoded.  See ``POST_FIELDS`` for the result.
    """

    track = True

    def __init__(self, text: str):
        super().__init__(text)
        self.author_href = self.author_name = None
        self.drop: list[str] = []
        self.location_link: tuple | None = None
        self._author_done = self._body_seen = False
        self.panel: list[str] = []
        self.number_text = self.time_abbr = self.time_title = None
        self.own: list[str] = []
        self.out: list[list[str]] = [[]]
        self.images: list[tuple] = []
        self.embeds: list[tuple] = []
        self.mentions: list[str] = []
        self.mention_quoted: list[bool] = []
        self.quote_links: list[tuple] = []
        self.thumbs: list[tuple] = []
        self.untagged: list[list[str]] = [[]]
        self._gap = False
        self._buf: dict[str, list[str]] = {}
        self._thumb_img: list = []

    def open_marks(self, tag, a):
        cls = _classes(a)
        m = set()
        if tag == "div":
            if "messageUserInfo" in cls:
                m.add("info")
            if "messageContent" in cls:
                m.add("content")
            if "signature" in cls:
                m.add("sig")
            if "bbCodeQuote" in cls:
                m.add("quote")
                if self.inside("body"):
                    self.out.append([])
            if "quoteExpand" in cls:
                m.add("expand")
        elif tag == "blockquote":
            if ("messageText" in cls and not self._body_seen
                    and not self.inside("sig")):
                self._body_seen = True
                m.add("body")
        elif tag == "h3":
            if "userText" in cls:
                m.add("usertext")
        elif tag == "dd":
            if self.inside("info"):
                m.add("dd")
                self._buf["dd"] = []
        elif tag == "abbr":
            if self.inside("permalink") and self.time_abbr is None:
                m.add("abbr")
                self._buf["abbr"] = []
        elif tag == "a":
            if ("username" in cls and "data-user" in a and self.inside("body")
                    and not self.inside("quote")):
                m.add("tagged")
                self.untagged.append([])
            if self.inside("usertext") and not self._author_done:
                self._author_done = True
                self.author_href = a.get("href")
                m.add("author")
                self._buf["author"] = []
            if "postNumber" in cls and self.number_text is None:
                m.add("postnum")
                self._buf["postnum"] = []
            if "datePermalink" in cls:
                m.add("permalink")
            if "LbTrigger" in cls and self.inside("content"):
                m.add("thumb")
                self._thumb_img = []
            if (a.get("itemprop") == "address" and self.inside("info")
                    and self.location_link is None):
                m.add("loc")
                self._buf["loc"] = []
        if _is_card_clutter(tag, a, cls):
            m.add("drop")
        return m

    def on_start(self, tag, a, raw):
        if tag == "span":
            if ("DateTime" in _classes(a) and self.inside("permalink")
                    and self.time_title is None and "title" in a):
                self.time_title = a["title"]
            return
        if not self.inside("content") or self.inside("sig"):
            return
        quoted = self.inside("quote")
        if tag == "img":
            if self.inside("body"):
                self.images.append((a.get("src"), a.get("data-url"), quoted, self._pos()))
            if self.inside("thumb"):
                self._thumb_img.append(a.get("src"))
        elif tag == "iframe":
            wrappers = []
            if self.stack and self.stack[-1][0] == "span":
                wrappers.append(self.stack[-1])
                if len(self.stack) > 1 and self.stack[-2][0] == "span":
                    wrappers.insert(0, self.stack[-2])
            attr = None
            for w in [w[1] for w in wrappers] + [a]:
                if w.get("data-s9e-mediaembed"):
                    attr = w["data-s9e-mediaembed"]
                    break
            self.embeds.append((a.get("src"), attr, quoted,
                                wrappers[0][3] if wrappers else self._pos()))
        elif tag == "a":
            cls = _classes(a)
            if "username" in cls and "data-user" in a:
                self.mentions.append(a["data-user"])
                self.mention_quoted.append(self.inside("quote"))
            if "AttributionLink" in cls:
                self.quote_links.append((raw, a.get("href"), self.counts.get("quote", 0)))
        elif tag == "br" and self.inside("body"):
            self.out[-1].append("\n")

    def handle_starttag(self, tag, attrs):
        self._gap = True
        super().handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._gap = True
        super().handle_endtag(tag)

    def handle_comment(self, data):
        self._gap = True

    def on_end(self, tag, a, marks, start, end):
        if not marks:
            return
        if "drop" in marks:
            self.drop.append((start, end))
        if "loc" in marks:
            self.location_link = (start, end, "".join(self._buf.pop("loc", [])))
        if "author" in marks:
            self.author_name = "".join(self._buf.pop("author", []))
        if "dd" in marks:
            self.panel.append("".join(self._buf.pop("dd", [])))
        if "postnum" in marks:
            self.number_text = "".join(self._buf.pop("postnum", []))
        if "abbr" in marks:
            self.time_abbr = "".join(self._buf.pop("abbr", []))
        if "thumb" in marks:
            self.thumbs.append((start, end, a.get("href"),
                                self._thumb_img[0] if self._thumb_img else None))
        if "quote" in marks and self.inside("body") and len(self.out) > 1:
            lines = [ln.strip() for ln in "".join(self.out.pop()).split("\n")]
            block = "\n".join("> " + ln for ln in lines if ln)
            self.out[-1].append("\n" + block + "\n" if block else "\n")

    def handle_data(self, data):
        for key in ("author", "dd", "postnum", "abbr", "loc"):
            if key in self._buf and self.inside(key):
                self._buf[key].append(data)
        if self.inside("body"):
            if not self.inside("quote"):
                self.own.append(data)
                self.out[-1].append(data)
                if not self.inside("tagged"):
                    self.untagged[-1].append(" " + data if self._gap else data)
                    self._gap = False
            elif not self.inside("expand"):
                self.out[-1].append(data)

    def result(self):
        while len(self.out) > 1:
            inner = self.out.pop()
            self.out[-1].extend(inner)
        return (self.author_href, self.author_name, self.panel, self.number_text,
                self.time_abbr, self.time_title, "".join(self.own).strip(),
                "".join(self.out[0]).strip(), self.images, self.embeds,
                self.mentions, self.quote_links, self.thumbs, self.drop,
                self.location_link, self.mention_quoted,
                ["".join(part) for part in self.untagged])


POST_FIELDS = ("author_href", "author_name", "panel", "number_text", "time_abbr",
               "time_title", "own_text", "quoted_text", "images", "embeds",
               "mentions", "quote_links", "thumbs", "drop", "location_link",
               "mention_quoted", "untagged")


def _is_card_clutter(tag: str, a: dict, cls: set) -> bool:
    """Parts of a post that a digest card leaves out: the likes bar, the
    member title, the avatar, the metadata bar, "new" marks and blobs of
    media that were inlined as links."""
    if tag == "div":
        ident = a.get("id") or ""
        return (ident.startswith("likes-post-") or ident in ("pic_blob", "media_blob")
                or "avatarHolder" in cls or "messageMeta" in cls)
    if tag in ("em", "h3"):
        return "userTitle" in cls
    return tag == "strong" and "newIndicator" in cls


def read_post(html: str | None):
    """Parse one post's markup; a tuple in ``POST_FIELDS`` order, or None.

    * author_href, author_name: first ``h3.userText a``.
    * panel: texts of the ``dd`` elements of ``div.messageUserInfo``.
    * number_text: text of the first ``a.postNumber`` (``#N``).
    * time_abbr, time_title: permalink time in ``a.datePermalink``, as
      ``abbr`` text and as ``span.DateTime`` title.
    * own_text: body text outside quotes, ends stripped.
    * quoted_text: body text with ``<br>`` as newlines, quoted lines
      prefixed ``> `` (once per depth) and expand labels left out.
    * images: ``(src, data_url, quoted, at)`` of body images; ``at`` is the
      0-based offset of the tag in the markup, as are all offsets below.
    * embeds: ``(src, provider, quoted, at)`` of content iframes, ``at``
      being that of the outermost of the wrapping spans; provider is ``data-s9e-mediaembed`` of the outermost of the
      two nearest wrapping spans, the inner span, or the iframe.
    * mentions: ``data-user`` values of content ``a.username`` links;
      mention_quoted says, for each, whether it sits inside a quote.
    * quote_links: ``(start_tag, href, depth)`` of ``a.AttributionLink``;
      depth is the number of quote blocks around the link (1 for a quote
      of another post, 2 for a quote inside that quote, ...).
    * thumbs: ``(start, end, href, img_src)`` of ``a.LbTrigger``.
    * drop: ``(start, end)`` of the elements a digest card leaves out.
    * location_link: ``(start, end, text)`` of the author's location link,
      or None.
    * untagged: own text cut at each tagged member, the tags left out; other
      markup between two pieces of text becomes a space.
    """
    if html is None:
        return None
    return PostReader(html).run().result()


# --------------------------------------------------------------------------
# One thread page: page fields and the source of each post element.
# --------------------------------------------------------------------------

class PageReader(_Reader):
    track = True

    def __init__(self, text: str):
        super().__init__(text)
        self.canonical = self.nav = None
        self.starter_href = self.starter_name = None
        self.start_abbr = self.start_title = None
        self.has_list = self.has_title = False
        self.notices: list[str] = []
        self.chrome: list[str] = []
        self.list_span: tuple | None = None
        self.posts: list[tuple] = []
        self._list_at: int | None = None
        self._buf: dict[str, list[str]] = {}
        self._post_number: str | None = None

    def open_marks(self, tag, a):
        cls = _classes(a)
        m = set()
        if (tag == "a" and "postNumber" in cls and self.inside("post")
                and self._post_number is None):
            m.add("pnum")
            self._buf["pnum"] = []
        if tag == "div" and {"PanelScroller", "Notices"} <= cls:
            m.add("notice")
        if ((tag == "header") or (tag == "div" and a.get("id") == "loginBar")
                or (tag == "div" and "quickReply" in cls)
                or (tag == "a" and a.get("title") == "Open quick navigation")):
            m.add("chrome")
        if tag == "ol" and "messageList" in cls and not self.has_list:
            self.has_list = True
            self._list_at = len(self.stack) + 1
            self._list_inner = self._pos() + len(self.get_starttag_text() or "")
            m.add("list")
        elif (tag == "li" and self._list_at == len(self.stack)
              and (a.get("id") or "").startswith("post-")):
            m.add("post")
        elif tag == "span" and "pageNavHeader" in cls and self.nav is None:
            m.add("nav")
            self._buf["nav"] = []
        elif tag == "div" and "titleBar" in cls:
            self.has_title = True
            m.add("title")
        elif tag == "a" and self.inside("title") and "username" in cls \
                and self.starter_href is None:
            self.starter_href = a.get("href")
            m.add("starter")
            self._buf["starter"] = []
        elif tag == "abbr" and self.inside("title") and self.start_abbr is None:
            m.add("sabbr")
            self._buf["sabbr"] = []
        return m

    def on_start(self, tag, a, raw):
        if tag == "link" and a.get("rel") == "canonical" and self.canonical is None:
            self.canonical = a.get("href")
        elif (tag == "span" and "DateTime" in _classes(a) and self.inside("title")
              and self.start_title is None and "title" in a):
            self.start_title = a["title"]

    def on_end(self, tag, a, marks, start, end):
        if not marks:
            return
        if "pnum" in marks:
            self._post_number = "".join(self._buf.pop("pnum", []))
        if "post" in marks:
            self.posts.append((a["id"][5:], self.text[start:end], self._post_number))
            self._post_number = None
        if "list" in marks:
            self._list_at = None
            close = self.text.rfind("</", 0, end)
            inner_end = close if close >= self._list_inner else end
            self.list_span = (self._list_inner, inner_end)
        if "notice" in marks:
            self.notices.append((start, end))
        if "chrome" in marks:
            self.chrome.append((start, end))
        for key in ("nav", "starter", "sabbr"):
            if key in marks:
                val = "".join(self._buf.pop(key, []))
                setattr(self, {"nav": "nav", "starter": "starter_name",
                               "sabbr": "start_abbr"}[key], val)

    def handle_data(self, data):
        for key in ("nav", "starter", "sabbr", "pnum"):
            if key in self._buf and self.inside(key):
                self._buf[key].append(data)


PAGE_FIELDS = ("canonical", "nav", "starter_href", "starter_name", "start_abbr",
               "start_title", "has_title", "has_list", "posts", "notices", "chrome",
               "list_start", "list_end", "last_post")


def read_page(html: str | None):
    """Parse one thread page; a tuple in ``PAGE_FIELDS`` order, or None.

    posts lists ``(id_text, element_source, number_text)`` for each ``li``
    whose id starts with ``post-`` and that sits directly in the first
    ``ol.messageList``; number_text is its first ``a.postNumber`` text.
    notices and chrome are the ``(start, end)`` offsets of the notice panel
    and of the header, login bar, quick reply and quick navigation;
    list_start and list_end are those of the message list's content.
    last_post is ``(id_text, number_text)`` of the last post, or None.
    """
    if html is None:
        return None
    r = PageReader(html).run()
    span = r.list_span or (None, None)
    return (r.canonical, r.nav, r.starter_href, r.starter_name, r.start_abbr,
            r.start_title, r.has_title, r.has_list, r.posts, r.notices, r.chrome,
            span[0], span[1], r.posts[-1][::2] if r.posts else None)


# --------------------------------------------------------------------------
# "Members who liked" pages and member profiles.
# --------------------------------------------------------------------------

class LikeReader(_Reader):
    def __init__(self, text: str):
        super().__init__(text)
        self.likes: list[tuple] = []
        self._cur: list | None = None
        self._buf: list[str] | None = None

    def open_marks(self, tag, a):
        cls = _classes(a)
        m = set()
        if tag == "li" and "memberListItem" in cls:
            self._cur = [None, None]
            m.add("item")
        elif tag == "div" and "extra" in cls and self.inside("item"):
            m.add("extra")
            self._buf = []
        return m

    def on_start(self, tag, a, raw):
        if (tag == "a" and self._cur is not None and self._cur[0] is None
                and "members/" in (a.get("href") or "")):
            self._cur[0] = a["href"]

    def on_end(self, tag, a, marks, start, end):
        if "extra" in marks and self._cur is not None:
            self._cur[1] = "".join(self._buf or [])
            self._buf = None
        if "item" in marks and self._cur is not None:
            self.likes.append(tuple(self._cur))
            self._cur = None

    def handle_data(self, data):
        if self._buf is not None and self.inside("extra"):
            self._buf.append(data)


def read_likes(html: str | None):
    """``[(member_href, time_text)]`` for each ``li.memberListItem``."""
    if html is None:
        return None
    return LikeReader(html).run().likes


class ProfileReader(_Reader):
    def __init__(self, text: str):
        super().__init__(text)
        self.canonical = self.username = self.address = None
        self.dds: list[str] = []
        self._buf: dict[str, list[str]] = {}

    def open_marks(self, tag, a):
        cls = _classes(a)
        m = set()
        if tag == "h1" and "username" in cls and self.username is None:
            m.add("h1")
            self._buf["h1"] = []
        elif tag == "div" and {"section", "infoBlock"} <= cls:
            m.add("info")
        elif tag == "dd" and self.inside("info"):
            m.add("dd")
            self._buf["dd"] = []
        elif tag == "a" and a.get("itemprop") == "address" and self.address is None:
            m.add("addr")
            self._buf["addr"] = []
        return m

    def on_start(self, tag, a, raw):
        if tag == "link" and a.get("rel") == "canonical" and self.canonical is None:
            self.canonical = a.get("href")

    def on_end(self, tag, a, marks, start, end):
        if "h1" in marks:
            self.username = "".join(self._buf.pop("h1", []))
        if "dd" in marks:
            self.dds.append("".join(self._buf.pop("dd", [])))
        if "addr" in marks:
            self.address = "".join(self._buf.pop("addr", []))

    def handle_data(self, data):
        for key in ("h1", "dd", "addr"):
            if key in self._buf and self.inside(key):
                self._buf[key].append(data)


PROFILE_FIELDS = ("canonical", "username", "address", "dds")


def read_profile(html: str | None):
    """Canonical link, ``h1.username`` text, address text, info-block dds."""
    if html is None:
        return None
    r = ProfileReader(html).run()
    return (r.canonical, r.username, r.address, r.dds)
