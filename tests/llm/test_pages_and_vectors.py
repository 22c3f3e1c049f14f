"""Page text, URL rules and vector search on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourfold.llm import nearest_vectors, page_text
from hourfold.llm.page_text import extract_main_text, main_text
from hourfold.llm.url_rules import Rule, judge_urls


def test_main_text_leaves_out_all_but_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><header>Top</header>
    <nav><a href="/">Menu</a></nav><div class="cookie-notice">We use</div><article><h1>Head &amp; tail</h1>
    <p>One <b>bo</b>ld&nbsp;word<br>next<p>Two<script>var a="</p>";</script><div class="ad">Buy</div><aside>Side</aside>
    <ul><li>a<li>b</ul><form><input>Send</form><!-- x --><div id="comments"><p>First!</p></div></article><footer>&copy;</footer>"""
    assert main_text(page) == "Head & tail One bold word next Two a b"
    assert main_text("") == "" and main_text("a < b &lt; c") == "a < b < c"
    assert main_text("<p>cut off <b>here</b> <a hre") == "cut off here <a hre"


def test_broken_and_endless_markup():
    deep = 100_000
    for tag in ("div", "b", "li", "p"):
        assert main_text(f"<{tag}>" * deep + "end" + f"</{tag}>" * deep + " after") == "end after"
        assert main_text(f"<{tag}>x" * deep).split() == (["x" * deep] if tag == "b" else ["x"] * deep)
    assert main_text("start " + "<a " * deep + "end").startswith("start <a <a ")
    assert main_text("start " + "<a " * deep + "> end") == "start end"
    for left_open in ("<a x='", "<![CDATA[", "<!", "</", "< ", "<a \"", "<!-- "):
        main_text(left_open * deep)
        main_text(left_open * deep + ">")
    assert main_text("<p title='it>one</p><p class=\"x\">two</p>") == "one two"
    assert main_text("a<![CDATA[ > ]]>b<!-- > <p> -->c<br/>d<p/>e") == "abc d e"


def test_articles_keep_paragraphs_that_others_share(spark):
    licence = "Released under the MIT License."
    rows = [(k, "http://a.test/", f"<article><h1>H {k}</h1><p>Story {k} of many</p><div>{licence}</div><p>{licence}</p></article>") for k in range(9)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"H {k} Story {k} of many {licence} {licence}" for k in range(9)}


def test_wrappers_with_the_article_are_no_asides():
    story = "A long story that fills most of this page. " * 5
    text = story.strip()
    article = f"<article><p>{story}</p></article>"
    for start, end in (("<form id='f'>", "</form>"), ("<div class='no-sidebar'>", "</div>"), ("<form><div class='content-sidebar-wrap'>", "</div></form>")):
        for inner in (article, f"<main>{story}</main>", f"<div>{story}</div>"):
            assert main_text(f"<body>{start}{inner}<div class='sidebar'>Links</div>{end}<footer>End</footer></body>") == text
    assert main_text(f"<article><div class='share-wrap'>{story}</div><div class='share'>Share</div></article>") == text
    assert main_text(f"<main><p>{story}</p><article>Teaser</article></main>") == text + " Teaser"
    assert main_text(f"<div>{story}</div><div class='related'><article>Teaser</article></div>") == text


def test_recurring_subtrees_of_a_host_are_deleted(spark):
    def page(k: int) -> str:
        return f"<body><div>Welcome to our site</div><div><p>Story {k} is long</p></div><div><span>Call us</span></div></body>"

    rows = [(k, f"http://a.test/{k}", page(k)) for k in range(8)] + [(100, "http://b.test/", page(100)), (101, None, None), (102, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("template", F.lit(1)).withColumn("host", F.lit(2))
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert {found[k] for k in range(8)} == {f"Story {k} is long" for k in range(8)}
    assert found[100] == "Welcome to our site Story 100 is long Call us"
    assert found[101] == found[102] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_boxes_that_recur_inside_articles_are_deleted_and_quoted_words_stay(spark):
    # The site and its stories are made up.
    rng = random.Random(4)
    stories = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(6)]

    def page(story: str) -> str:
        box = "<div class='x1'><p>Get our letter</p><p>Every week</p></div>"
        return f"<article><h2>Summary</h2><p>{story} <b>Note</b></p>{box}<ul><li>Salt</li><li>{story[:9]}</li></ul></article>"

    copies = [stories[0].replace(" ", f" w{k} ", 1) for k in range(12)]
    rows = [(k, "http://a.test/", page(story)) for k, story in enumerate(stories)]
    rows += [(100 + k, "http://b.test/", f"<article><p>{copy}</p><p>{stories[1]}</p></article>") for k, copy in enumerate(copies)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, story in enumerate(stories):
        assert found[k] == f"Summary {story} Note Salt {story[:9].strip()}"
    for k, copy in enumerate(copies):
        assert found[100 + k] == f"{copy} {stories[1]}"


@pytest.mark.parametrize("limit", [1000, 0])
def test_a_notice_on_few_pages_of_a_large_host_is_deleted(spark, monkeypatch, limit):
    monkeypatch.setattr(page_text, "BROADCAST_SUBTREES", limit)
    # Every page is made up.
    notice = "<div>Section notice</div>"
    rows = [(k, "http://a.test/", f"<body>{notice if k < 5 else ''}<div>Story {k} is long</div><table><tr><td>7</td><td>{k}</td></tr></table></body>") for k in range(200)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Story {k} is long 7 {k}" for k in range(200)}


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "a-b.com", "x.b.a.com", "org", "", "A.Com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/fr/"]
    urls = [None, "", "a.com/en/", "://"] + [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#/en/'])}" for _ in range(300)]
    rules = [Rule("block", "com"), Rule("allow", "a.com", "/en/"), Rule("block", "b.a.com", "/en/x"), Rule("allow", "b.a.com"), Rule("block", "org", "/fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3).withColumn("rule", F.lit(0))
    for per_block in (500_000, 2):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("hourfold.llm.url_rules.RULES_PER_BLOCK", per_block)
            found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
        for page_id, url in enumerate(urls):
            rest = url.split("://", 1)[1] if url and "://" in url else ""
            rest = rest.split("?")[0].split("#")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
            fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
            best = max(fitting, key=lambda r: len(r.name), default=None)
            row = found[page_id]
            assert (row.host, row.path, row.rule) == (host, path, best and best.name), url
            assert row.verdict == (best.verdict if best else "allow")


@pytest.mark.parametrize("shard_rows", [20_000, 60])
def test_search_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest_vectors, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 5)
    monkeypatch.setattr(nearest_vectors, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    values = np.vstack([rng.normal(size=(150, 6)), np.zeros((60, 6)), np.ones((90, 6))])
    rows = [(k, row.tolist()) for k, row in enumerate(values)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1020, []), (1040, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    found = nearest_vectors.top_k(nearest_vectors.whole_vectors(table), F.col("vec_id") % 20 == 0)
    whole = np.floor(values * 64)
    expected = []
    for query in range(0, len(rows), 20):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(len(rows)), -scores)) if k != query][:20]
        expected += [(query, rank, int(k), int(scores[k])) for rank, k in enumerate(order, start=1)]
    assert sorted(map(tuple, found.collect())) == expected
    again = nearest_vectors.whole_vectors(table.union(table.where("vec_id = 20")))
    asked = nearest_vectors.top_k(again, F.col("vec_id") == 20)
    assert sorted(map(tuple, asked.collect())) == [row for row in expected if row[0] == 20]
    few = nearest_vectors.whole_vectors(table.where("vec_id < 4"))
    assert nearest_vectors.top_k(few, F.col("vec_id") == 0).count() == 3
    assert nearest_vectors.top_k(few.limit(0), F.col("vec_id") == 0).count() == 0
