"""Builders of small forum markup for tests.  All names, texts and ids in
the markup built here are made up for the tests."""

from __future__ import annotations

import html as H

FORUM = "https://forum.example.test/community/"


def post_li(pid: int, num: int, user_id: int = 10, name: str = "alice",
            body: str = "hello", dds: tuple[str, ...] = ("Mar 5, 2011", "Townsville"),
            time: str = "Mar 6, 2018 at 12:05 AM", time_form: str = "abbr",
            signature: str = "", edited: str | None = None) -> str:
    """One post element as the forum renders it."""
    panel = "".join(f'<dl class="pairsJustified"><dt>x:</dt><dd>{d}</dd></dl>' for d in dds)
    if time_form == "abbr":
        t = f'<abbr class="DateTime" data-time="1">{time}</abbr>'
    else:
        t = f'<span class="DateTime" title="{time}">{time.split(" at ")[0]}</span>'
    edit = (f'<div class="editDate">Last edited: <span class="DateTime" title="{edited}">x'
            f'</span></div>') if edited else ""
    sig = (f'<div class="baseHtml signature messageText ugc"><aside>{signature}</aside></div>'
           if signature else "")
    return (
        f'<li id="post-{pid}" class="message" data-author="{H.escape(name)}">'
        f'<div class="messageUserInfo"><div class="messageUserBlock">'
        f'<div class="avatarHolder"><a href="members/{name}.{user_id}/" class="avatar">'
        f'<img src="data/avatars/m/{user_id}.jpg" /></a></div>'
        f'<h3 class="userText"><a href="members/{name}.{user_id}/" class="username">'
        f'{H.escape(name)}</a><em class="userTitle">Member</em></h3>'
        f'<div class="extraUserInfo">{panel}</div></div></div>'
        f'<div class="messageInfo primaryContent"><div class="messageContent"><article>'
        f'<blockquote class="messageText SelectQuoteContainer ugc baseHtml">{body}'
        f'<div class="messageTextEndMarker">&nbsp;</div></blockquote></article>{edit}</div>'
        f'{sig}<div class="messageMeta ToggleTriggerAnchor"><div class="privateControls">'
        f'<a href="{FORUM}threads/t.1/#post-{pid}" title="Permalink" '
        f'class="item muted postNumber hashPermalink OverlayTrigger">#{num}</a>'
        f'<a href="posts/{pid}/" title="Permalink" class="datePermalink">{t}</a></div>'
        f'<div class="publicControls"><a href="posts/{pid}/" title="Permalink" '
        f'class="item muted postNumber">#{num}</a></div></div>'
        f'<div id="likes-post-{pid}"></div></div></li>')


def quote(author: str, qid: int, text: str) -> str:
    return (f'<div class="bbCodeBlock bbCodeQuote" data-author="{author}"><aside>'
            f'<div class="attribution type">{author} said: '
            f'<a href="goto/post?id={qid}#post-{qid}" class="AttributionLink">&uarr;</a></div>'
            f'<blockquote class="quoteContainer"><div class="quote">{text}</div>'
            f'<div class="quoteExpand">Click to expand...</div></blockquote></aside></div>')


def mention(uid: int, name: str) -> str:
    return f'<a href="members/{name}.{uid}/" class="username" data-user="{uid}, {name}">@{name}</a>'


def page(posts: list[str], page_no: int = 1, of: int = 1, title: bool = True,
         canonical: str = FORUM + "threads/round-one.1000001/") -> str:
    bar = ('<div class="titleBar"><h1>Round</h1><p>started by '
           '<a href="members/org.7/" class="username">org</a>, '
           '<span class="DateTime" title="Oct 27, 2018 at 11:57 AM">Oct 27, 2018</span>.</p></div>'
           if title else "")
    return (f'<html><head><link rel="canonical" href="{canonical}" /><script>'
            f'(adsbygoogle = window.adsbygoogle || []).push({{enable_page_level_ads: true}});'
            f'</script></head><body><div id="loginBar">Log in</div><header>h</header>'
            f'<div class="PanelScroller Notices"><ol><li class="Notice">n</li></ol></div>{bar}'
            f'<div class="pageNavLinkGroup"><span class="pageNavHeader">Page {page_no} of {of}'
            f'</span><a title="Open quick navigation">...</a></div>'
            f'<ol class="messageList" id="messageList">{"".join(posts)}</ol>'
            f'<div class="quickReply">reply</div></body></html>')
