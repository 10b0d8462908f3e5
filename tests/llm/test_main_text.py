"""Main texts of made-up pages of several kinds."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from pitchside.llm import main_text

SCHEMA = "page_id bigint, url string, html string, main_text string"
STORY = "<h1>A title</h1><p>First words of the story, which go on for a while.</p><p>One.</p><p>The end of it, at last.</p>"
TEXT = "A title\n\nFirst words of the story, which go on for a while.\n\nOne.\n\nThe end of it, at last."
AROUND = ('<!DOCTYPE html><html><head><title>A title</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">'
          '<header><h2>Site name</h2><p>Every day something new to read.</p></header><nav><ul><li><a href="/a">Home</a><li><a href=/b>News</a></ul></nav>',
          '<aside><p>Other people read this and were glad about it.</p></aside><footer>&copy; somebody</footer></body></html>')
CASES = {
    "article": (f"<article>{STORY}</article>", TEXT),
    "main": (f"<main>{STORY}</main>", TEXT),
    "plain division": (f'<div id="story">{STORY}</div>', TEXT),
    "truncated": (f"<article>{STORY}", TEXT),
    "inside": (f'<article>{STORY.replace("<p>One", "<div class=ad>Buy this now. It is cheap, and it is good for you and yours.</div><p>One")}</article>', TEXT),
    "notice and form": (f'<div class="cookie-notice"><p>We use cookies to make this page better for all.</p></div><article>{STORY}</article>'
                        '<form action="/s"><label>Your name, please</label><input><button>Send</button></form>', TEXT),
    "comments": (f'<article>{STORY}</article><section id="comments"><article class="comment"><p>{"I disagree with all of this. " * 40}</p></article></section>', TEXT),
    "comments inside": (f'<article>{STORY}<div class="comments"><p>{"I disagree with all of this. " * 40}</p></div></article>', TEXT),
    "own header": (f'<article><header>{STORY.replace("</h1>", "</h1></header>")}</article>', TEXT),
    "form around the page": (f'<form id="aspnet">{STORY}</form>', TEXT),
    "unclosed tags": ("<article><h1>A  title</h1><p><b>First<br>words<p>and <i>mo</i>re &amp; more&nbsp;&lt;<ul><li>one<li>two</ul></article>",
                      "A title\n\nFirst words\n\nand more & more <\n\none\n\ntwo"),
    "odd attributes": ("<article title='a > b' data-x=\"<p>\"><p class=x title=it's>Some words to read here.</p></article>", "Some words to read here."),
    "long": (f"<article>{'<p>Many words here.</p>' * 30_000}</article>", "\n\n".join(["Many words here."] * 30_000)),
}


@pytest.mark.parametrize("name", CASES)
def test_kinds_of_pages(name):
    source, expected = CASES[name]
    assert main_text.Page(source.join(AROUND)).content(main_text.scores_of({})) == expected


@pytest.mark.parametrize("source, expected", [("", ""), ("<", "<"), ("just text", "just text"), ("<nav>Home</nav>", ""), ("<script>x", ""),
                                              ("<!-- <p>no</p>", ""), ("<p>a</p></div></b><p>b", "a\n\nb"), ("a < b", "a < b")])
def test_odd_sources(source, expected):
    assert main_text.Page(source).content(main_text.scores_of({})) == expected


def test_rows_and_learnt_scores(spark):
    rows = [(i, "u", source.join(AROUND), "clash") for i, (source, _) in enumerate(CASES.values())]
    rows += [(100, None, None, None), (101, "u", "", None), (None, "u", "<p>no id</p>", None), rows[0]]
    pages = spark.createDataFrame(rows, SCHEMA)
    scores = main_text.learn_scores(pages)
    assert scores["paragraph"] > 1 and scores["part"] < -1 and scores["tag"] < 0
    found = main_text.extract_texts(pages, scores)
    assert found.columns == ["page_id", "url", "html", "main_text"] and found.count() == len(rows)
    for r in found.collect():
        expected = [text for _, text in CASES.values()][r.page_id] if r.page_id is not None and r.page_id < 100 else ("no id" if r.page_id is None else "")
        assert r.main_text == expected
    none = pages.where("false")
    assert main_text.extract_texts(none, main_text.learn_scores(none)).count() == 0


def test_stored_pages_give_their_whole_articles(spark, data_root):
    """The articles of the stored pages hold nothing but text, so plain patterns can read them."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").where(F.col("html").isNotNull())
    found = {r.page_id: r for r in main_text.extract_pages(spark, f"{data_root}/sf0.01").collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert found[r.page_id].text == "\n\n".join(b for b in blocks if b)
        assert found[r.page_id].n_chars == len(found[r.page_id].text)
