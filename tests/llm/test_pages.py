"""Main text and URL verdicts of web pages."""

import time

from pyspark.sql import functions as F

from tickloom.llm.page_text import main_text, main_text_column
from tickloom.llm.url_filter import Rule, judge_urls

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies on this site, and we say so at length here.</div>
<article><h1>Title &amp; more</h1><p>One  long\n paragraph with <b>bold</b>, <i>it</i>alic and a <a href=x>link</a>.
<p>Short.<p><b>Open tag<br>next<p>Last one of the article, again with a few more words in it.
<div class="comments"><p>First! I disagree with every single word of this long article.</p></div></article>
<aside>Read this too, it is also very long and very interesting to everyone.</aside>
<form><label>Name</label><button>Send</button></form><footer>&copy; Site</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE).split("\n") == [
        "Title & more",
        "One long paragraph with bold, italic and a link.",
        "Short.",
        "Open tag next",
        "Last one of the article, again with a few more words in it.",
    ]


def test_main_text_without_article():
    body = "<p>A paragraph that holds quite a few words of running text.</p>" * 3
    page = f"<body><div class=menu><a>x</a></div><div id=c>{body}</div><div><a>a</a><a>b</a><a>c</a></div></body>"
    assert main_text(page).count("\n") == 2


def test_short_blocks_between_paragraphs():
    text = "<p>A paragraph that holds quite a few words of running text, and then some more of them.</p>"
    short = "<ul><li>Eggs<li>Milk</ul><table><tr><td>1<td>2</table><blockquote>So.</blockquote><div><p>Yes.</div>"
    menu = "<div><a>a</a><a>b</a><a>c</a></div>"
    for start, end in (("<div>", "</div>"), ("<div><section>", "</section></div>"), ("", "")):
        lines = main_text(f"<body>{menu}{start}{text * 3}{short}{text * 3}{end}{menu}</body>").split("\n")
        assert lines[3:-3] == ["Eggs", "Milk", "1 2", "So.", "Yes."] and len(lines) == 11
    assert main_text(f"<body>{menu}<div>{text * 3}{short}</div></body>").endswith("So.\nYes.")


def test_main_text_inside_marked_elements():
    text = "A paragraph that holds quite a few words of running text."
    body = f"<nav><a>Home</a></nav><article><p>{text}<p>{text}</article>"
    pages = [
        f"<head><title>T</title><body>{body}",
        f"<head><meta charset=utf-8><div>{body}</div>",
        f"<body><form action=x>{body}<input></form></body>",
        f"<body><a>Skip</a><div class=has-sidebar>{body}<div class=sidebar><p>{text}</p></div></div></body>",
        f"<body><form><div class=no-menu><div><p>{text}<p>{text}</div></div></form></body>",
        f"<body><div class=search><main><p>{text}<p>{text}</main></div><p>Imprint</p></body>",
        f"<body>{body}<div class=comments>" + f"<article><p>{text}</article>" * 9 + "</div></body>",
    ]
    assert [main_text(page).split("\n")[:2] for page in pages] == [[text, text]] * 7
    assert main_text(pages[3]).count(text) == main_text(pages[6]).count(text) == 2


def test_names_inside_an_article():
    text = "A paragraph that holds quite a few words of running text."
    kept = ['p class="share-price"', 'div class="search-results"', 'h2 id="social-impact"', 'section id="related-work"', 'p class="lead notice-period"']
    gone = ['div class="comment-list"', 'ul id="comments"', 'div class="left share-buttons"', 'section class="related_posts"', "div class=ad"]
    blocks = "".join(f"<{tag}>{tag.split()[0]} {k}</{tag.split()[0]}>" for k, tag in enumerate([*kept, *gone]))
    lines = main_text(f"<body><article><p>{text}</p>{blocks}<p>{text}</p></article></body>").split("\n")
    assert lines == [text, *(f"{tag.split()[0]} {k}" for k, tag in enumerate(kept)), text]


def test_unclosed_tags_take_no_more_than_their_share():
    begin = time.monotonic()
    for tag in ("div", "b", "article", "p"):
        assert main_text(f"<{tag}>word " * 100_000 + "</i>" * 100_000).count("word") == 100_000
    assert time.monotonic() - begin < 60


def test_pages_as_a_column(spark):
    pages = spark.createDataFrame([("<p>a",), ("<p>a",), (None,)], "html string")
    assert [r[0] for r in pages.select(main_text_column(F.col("html"))).collect()] == ["a", "a", ""]
    assert pages.limit(0).select(main_text_column(F.col("html"))).collect() == []


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<script>x") == main_text("<p> </p>") == ""
    assert main_text("just  text") == "just text"
    assert len(main_text("<article>" + "<p>word word word</p>" * 20_000)) == 20_000 * 15 - 1


def test_url_verdicts(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "a.net", "/en/"), Rule("block", "b.com", "/x")]
    urls = {
        "http://A.net/en/1?x": ("a.net", "/en/1", "a.net/en/", "allow"),
        "https://m.a.net/de#/en/": ("m.a.net", "/de", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://notb.com/x": ("notb.com", "/x", None, "allow"),
        "http://b.com/xy": ("b.com", "/xy", "b.com/x", "block"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://free-bets.org": ("free-bets.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), rules).collect() == []
