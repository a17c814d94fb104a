"""Main text of small made-up pages."""

import pytest

from tapline.llm.pagetext import extract_main_text, main_text

LONG = "This is the story of a man who lived in the old house by the sea and of all that he found in it."
FRAME = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>Hi</p>", "Hi"), ("plain &lt;text&gt;\n here", "plain <text> here"),
    (f"<article><h1>Title</h1><p>{LONG}<br>a&nbsp;b<p>The <b>e</b>nd</article><footer>{LONG}</footer>", f"Title {LONG} a b The end"),
    (f"<article><h1>A</h1><aside>{LONG}</aside><p>B</p><div class='user-comments'><p>{LONG}</p></div></article>", "A B"),
    # Without articles or telling names, blocks are judged by their words and neighbours.
    (f"<div>{FRAME}</div><h2>Title</h2><div>{LONG}</div><div>He left.</div><div>{LONG}</div>{FRAME}<div>Imprint</div>",
     f"Title {LONG} He left. {LONG}"),
    (f"<div>{LONG}</div><div>red blue green small big round flat cheap new old used fast slow hot cold wet dry</div>{FRAME}", LONG),
    (f"<script>var t='<p>x</p>'</script><style>p{{}}</style><form>{LONG}</form><p>{LONG}</b></p><![if x]>", LONG),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_pages_keep_their_rows(spark):
    long = "<p>" + "the word of it " * 200_000 + "</p>"
    rows = [(1, "u", None, "x"), (2, None, "<p>a</p>", "x"), (2, None, "<p>a</p>", "x"), (3, "v", long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r["page_id"], r["url"], len(r["text"])) for r in extract_main_text(pages).collect())
    assert got == [(1, "u", 0), (2, None, 1), (2, None, 1), (3, "v", 2_999_999)]
    assert extract_main_text(pages.limit(0)).count() == 0
