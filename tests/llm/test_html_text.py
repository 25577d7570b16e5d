"""The article comes out whole and alone. All pages here are made up for the test."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from arealens.llm.html_text import extract_text, main_text

PROSE = "A sentence of plain prose, long enough to count as text. " * 4
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style></head><body class="home">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div id="wrap"><article><header><h1>Fish &amp; chips</h1></header><p>{PROSE}<b>Bold</b>ly&nbsp;said<br>twice
<p>Short.<script>var t = "</p><p>no";</script><div class="ad-box">Buy now</div><ul><li>First<li>Second</ul>
<form><label>Mail</label><input></form><section class="comments"><p>{PROSE}</p></section><p>{PROSE}</article>
<aside>More</aside></div><div class="cookie-notice">We use cookies</div><footer>&copy; Site</footer></body></html>"""


def test_article_only():
    prose = PROSE.strip()
    assert main_text(PAGE).split("\n") == ["Fish & chips", f"{prose} Boldly said twice", "Short.", "First", "Second", prose]


MENU = '<div class="box"><ul>' + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul></div>"
ADVERT = '<div class="box">Our new kettle boils in a minute, order it today.</div>'
STORY = [f"Part {i}. " + PROSE.strip() for i in range(4)]
HALVES = ["".join(f"<p>{p}</p>" for p in half) for half in (STORY[:2], STORY[2:])]
TEXT = "".join(HALVES)


def test_parts_around_the_article_without_telling_names():
    pages = {
        "siblings": f'<body>{MENU}{ADVERT}<div class="c1"><h1>Title</h1>{TEXT}</div>{MENU}{ADVERT}</body>',
        "wrapped": f'<body><div class="w">{MENU}<div>{ADVERT}<div><h1>Title</h1><div>{TEXT}</div></div></div>{MENU}</div></body>',
        "in the body": f"<body>{MENU}{ADVERT}<h1>Title</h1>{TEXT}{MENU}</body>",
        "in two containers": f"<body>{MENU}<h1>Title</h1><div>{HALVES[0]}</div>{ADVERT}<div>{HALVES[1]}</div>{MENU}</body>",
        "in a table": f"<table><tr><td>{MENU}</td><td><h1>Title</h1>{TEXT}</td><td>{ADVERT}</td></tr></table>",
        "links in the article": f"<body>{MENU}<div><h1>Title</h1>{TEXT}{MENU}</div>{ADVERT}</body>",
    }
    assert {k: main_text(p).split("\n") for k, p in pages.items()} == {k: ["Title", *STORY] for k in pages}


def test_names_and_forms_around_the_whole_article():
    layouts = {
        "layout name": f'<body class="x"><div class="has-sidebar">{MENU}<div>{TEXT}</div><div class="sidebar"><p>More</p></div></div></body>',
        "negated name": f'<main class="content no-ads">{TEXT}</main><div class="ads"><p>Buy now</p></div>',
        "form": f'<body><form action="/"><div>{TEXT}</div><form class="newsletter"><p>Mail</p></form></form></body>',
        "open head": f"<html><head><meta charset=utf-8><title>Site</title><body><div>{TEXT}</div></body></html>",
        "no body tag": f"<head><title>Site</title><div>{TEXT}</div>",
    }
    assert {k: main_text(p).split("\n") for k, p in layouts.items()} == {k: STORY for k in layouts}


def test_odd_pages(spark):
    pages = [None, "", "<", "plain words", "<p>a < b</p>", "<p>unclosed", "</p></div>x", "<nav>only menu</nav>", "<!-- x", "<script>x", "<p>" * 3000 + "deep" + "<div>" * 3000]
    out = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select("i", extract_text(F.col("html")).alias("t"))
    assert [r.t for r in out.orderBy("i").collect()] == ["", "", "<", "plain words", "a < b", "unclosed", "x", "", "", "", "deep"]


def test_long_malformed_pages():
    """Each takes seconds; going back over the page from every tag would take hours."""
    for piece in ("<a ", "<font>", "<hr><i>", "<div></x>", "<! ", "<a '>' ", '<a "', "<article>a ", "<td><b>", "</p><p>x", "<p class=a"):
        page = piece * (1_000_000 // len(piece))
        start = time.process_time()
        main_text(f"<p>{PROSE}</p>{page}")
        assert time.process_time() - start < 30, piece


def test_unclosed_tags_and_quotes():
    assert main_text("<p>one</p><p>two <a href='x") == "one\ntwo <a href='x"
    assert main_text("""<p title="a>b">one</p><p title="a>two</p><p>three</p>""") == "one\ntwo\nthree"


def test_pages_of_the_tables(spark, sf001):
    """The article element of these pages holds all of the article and nothing else."""
    page = spark.read.parquet(f"{sf001}/pages.parquet")
    inner = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*?)(?:</article>|<footer|\z)", 1), "<[^>]*>", " ")
    out = page.select(inner.alias("inner"), extract_text(F.col("html")).alias("t")).collect()
    import html

    assert all(html.unescape(r.inner).split() == r.t.split() for r in out)
