"""Main text of made-up pages of several layouts."""

import os
import re

import pytest

from conftest import ODD, SF
from firmlens.llm.main_text import extract_main_text, read_blocks, run_main_text

SCHEMA = "page_id long, url string, html string, text string, path int"
WORDS = "plain words of a story that goes on for a while and then ends"


def page(main, extra=""):
    return (
        '<!doctype html><html><head><title>Site</title><style>p{}</style></head><body class="has-sidebar">'
        '<header><h1>Site name</h1><p>Claim of the site</p></header>'
        '<div id="cookie-notice"><p>We use cookies, and this notice says so at some length for you.</p></div>'
        '<nav><ul><li><a href="/a">Home</a></li></ul></nav><script>var a = "</p><p>no</p>";</script>'
        f'<div class="wrap"><div class="post post-17">{main}</div>{extra}'
        '<div class="sidebar"><p>Read this too, it is on every page of the site.</p></div></div>'
        '<div class="comments"><p>First! I liked this very much and will say so in many words.</p></div>'
        '<form><p>Your mail</p><input name="x"></form><footer>&copy; Site</footer></body></html>'
    )


def texts(spark, rows):
    docs = spark.createDataFrame([(i, u, h, "t", 1) for i, (u, h) in enumerate(rows)], SCHEMA)
    found = extract_main_text(docs).collect()
    assert len(found) == len(rows)
    return {r.doc.page_id: r.text for r in found}


def test_site_furniture_is_left_out(spark):
    body = f"<h2>A &lt;title&gt;</h2><p>{WORDS}\n  <b>bold</b><br>next</p><p>Fish &amp; chips<ul><li>one<li>two</ul>"
    got = texts(spark, [("http://a.example/1", page(body))] * 3)
    assert set(got.values()) == {f"A <title>\n{WORDS} bold next\nFish & chips\none\ntwo"}


def test_pages_follow_their_host(spark):
    usual = "".join(f'<div class="part"><p>{WORDS}</p></div><p>{WORDS}</p>' for _ in range(2))
    # One section of this page outweighs the rest, so alone it would be taken for the whole.
    odd = f'<p>Opening.</p><div class="part"><p>{(WORDS + " ") * 20}</p></div><p>Closing.</p>'
    rows = [(f"https://b.example/{i}?p=2", page(usual)) for i in range(4)]
    got = texts(spark, [*rows, ("https://B.example:443/odd", page(odd)), ("https://c.example/", page(odd))])
    assert got[4].startswith("Opening.\n") and got[4].endswith("\nClosing.")
    assert got[5] == ((WORDS + " ") * 20).strip()


def test_odd_pages(spark):
    rows = [
        (None, None), ("x", ""), ("http://d.example", "no markup at all, 1 < 2"), (None, "<p>open <b>ends"),
        ("http://d.example", "<nav><a href='/'>menu only</a></nav>"), (None, "<!-- never closed <p>x</p>"),
        ("http://e.example", "<div>" * 20_000 + "deep"), ("http://e.example", f"<article><p>{'long ' * 200_000}</p></article>"),
        ("http://f.example", '<p title="a > b">after</p><script>while (1 < 2) {'),
    ]
    got = texts(spark, rows)
    assert [got[i] for i in range(7)] == ["", "", "no markup at all, 1 < 2", "open ends", "", "", "deep"]
    assert got[7] == ("long " * 200_000).strip() and got[8] == "after"
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unfinished_markup_takes_no_longer():
    assert read_blocks("<a title=\"" * 5_000)[:0] == []
    assert len(read_blocks("<p>x" * 50_000)) == 50_000


@pytest.mark.parametrize("folder", [SF, ODD])
def test_articles_of_whole_tables(spark, folder):
    import html

    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
    got = {r.page_id: r for r in run_main_text(spark, folder).collect()}
    assert len(got) == len(pages)
    for p in pages:
        inner = re.search(r"<article>(.*)</article>", p.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
        blocks = [" ".join(html.unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()) for b in blocks]
        assert got[p.page_id].text == "\n".join(b for b in blocks if b)
        assert got[p.page_id].n_chars == len(got[p.page_id].text)
