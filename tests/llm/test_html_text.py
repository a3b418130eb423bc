"""Main text of made-up pages."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from rookery.llm.html_text import extract_text, main_text, page_texts, surges

ARTICLE = "<h1>Title &amp; more</h1><p><b>One\n  two.<br><p>Short.</p><p>See <a href='/x'>this link</a> &lt;b&gt;</p>"
WANT = "Title & more\nOne two.\nShort.\nSee this link <b>"


def test_article_without_what_lies_beside_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href=/a>Home</a></ul></nav><!-- ad --><div class="top-ad"><div>Buy</div> now</div>
    <article>{ARTICLE}<aside>More</aside><form>Mail <input name=q></form><p>End.</p><section id="comments"><p>First!</p></section>
    </article><div class="cookie-notice">We use cookies</div><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == WANT + "\nEnd."
    assert main_text(page[:page.index("See")]) == WANT[:WANT.index("\nSee")]


def test_pages_without_an_article_element():
    long = "A paragraph with a good number of words in it, as articles have. " * 3
    links = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(9))
    page = f"<body><ul>{links}</ul><div><p>{long}</p><p>Yes.</p><p>{long}</p></div><ul>{links}</ul><p>Imprint</p></body>"
    assert main_text(page) == f"{long.strip()}\nYes.\n{long.strip()}"


def test_a_huge_paragraph_hides_no_others():
    huge, short = "word " * 4000, "An ordinary paragraph of this made-up page, with some words. " * 5
    links = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(9))
    title, see = "<h1><a href=/t>The title</a></h1>", "<p><a href=/s>See the other part</a></p>"
    parts = [f"<p>{huge}</p>", *[f"<p>{short}</p>"] * 4, see, "<h2>More</h2>", *[f"<p>{short}</p>"] * 3]
    page = f"<body><ul>{links}</ul>{title}{''.join(parts)}<ul>{links}</ul><p>Imprint</p></body>"
    want = ["The title", huge.strip(), *[short.strip()] * 4, "See the other part", "More", *[short.strip()] * 3]
    assert main_text(page).split("\n") == want


def test_a_part_without_end_tag_hides_only_itself():
    assert main_text('<article><p class="share">Share this<p>First paragraph.<p>Second paragraph.</article>') == "First paragraph.\nSecond paragraph."
    assert main_text('<article><p class=share><b>Share<p>First.<div class=ad><p>Buy</article><p>Beside') == "First."
    page = '<article><ul><li class="ad">Buy<ul><li>now</ul><li>Real item</ul><p>Text<table><tr><td class=ad>Buy<td>One<tr class=ad><td>Buy<tr><td>Two</table></article>'
    assert main_text(page) == "Real item\nText\nOne\nTwo"
    assert main_text('<article><ol><li class=ad>Buy</ol><p>After</article>') == "After"


def test_names_of_topics_are_no_parts_beside():
    page = '<article><section class="search-engine-history"><p>Kept.</p></section><div class="share-buttons">Share</div><div id=related_posts>More</div></article>'
    assert main_text(page) == "Kept."


def test_optional_end_tags_make_no_difference(data_root):
    pages = pq.read_table(os.path.join(data_root, "sf0.01", "pages.parquet"))["html"].to_pylist()
    optional = re.compile("</(p|li|dt|dd|td|th|tr|option)>", re.I)
    assert sum(bool(optional.search(html)) for html in pages if html) > 100
    assert all(main_text(optional.sub("", html)) == main_text(html) for html in pages if html)


def test_surges_end_at_dives():
    assert surges([0, 5, 0, 9, 0, 0, 0, 2, 0], 0) == [(1, 4), (7, 8)] and surges([], 0) == []


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (2, None, "", "x"), (3, "u", "just text", "x"), (4, "u", "<nav>never closed", "x"),
            (5, "u", "<div class=ad>open<article><p>in &am", "x"), (6, "u", "<article><p>" + "long " * 100_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(df).orderBy("page_id").collect()
    assert [r.text for r in got[:6]] == ["", "", "", "just text", "", "in &am"] and got[6].n_chars == 499_999
    assert extract_text(df.limit(0)).count() == 0


def test_real_pages_hold_no_boilerplate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in page_texts(spark, folder).collect():
        assert r.text and "©" not in r.text and "track(" not in r.text
        assert r.n_chars < len(html[r.page_id])
