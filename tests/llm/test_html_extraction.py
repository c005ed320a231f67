"""Tests for HTML text block extraction and decision tree classification on unseen pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from spendscape.functions.frames import create_local_df
from spendscape.llm import queries
from spendscape.llm.html_blocks import extract_text_blocks
from spendscape.llm.html_extraction import (
    load_example_pages,
    extract_main_text,
    fit_block_tree,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    edge_case_rows,
    make_text,
    make_texts_df,
    with_passthrough_columns,
)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_example_pages(spark))


def extract(spark, tree, pages):
    rows = collect_by_id(
        extract_main_text(make_texts_df(spark, pages, 1), tree, html_col="text")
    )
    return [rows[n]["text"] for n in range(len(pages))]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a <b>b</b>c<br>d\n\t e&nbsp;f<p>g", ["a bc d e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 & 3",
            ["<p> &amp; ééé 1 < 2 & 3"],
        ),
        ('<script>a="</p><!--"</SCRIPT >b<style>p{}</style><!-- <p>c -->d', ["bd"]),
        ("<!DOCTYPE html><title>a<p>b</title><![if x]><?php y ?>c", ["c"]),
        ("""<div title="a>b" x='>' it's>c</div></div></span>d""", ["c", "d"]),
        (
            '<p hidden>a<p style="DISPLAY: none">b</p><svg/>c<svg><text>d</text></svg>',
            ["c"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        ("&#" + "9" * 5_000 + ";&#00000000065;", ["�A"]),
    ],
    ids=lambda value: repr(value)[:30],
)
def test_extracts_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_unclosed_elements_do_not_propagate_context_hints():
    page = """<p class="notice">a<article><p>b<div class="ad"><p>c</div>
        <ul><li class="share">d<li>e</ul><p><i class="social">f</i> and more</article>"""
    hints = [
        (b.context.in_article, b.context.in_furniture)
        for b in extract_text_blocks(page)
    ]
    assert hints == [(0, 1), (1, 0), (1, 1), (1, 1), (1, 0), (1, 0)]


def test_link_density():
    blocks = extract_text_blocks('<p><a href="/">abc</a> d<p><a name="anchor">e</a>')
    assert [block.link_density for block in blocks] == [0.75, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-=\"' &#;[xp", "<a ", "<script>", "</a>", "<p>", "<!--"])
    )
)
def test_handles_arbitrary_malformed_markup(parts):
    assert all(
        block.text == " ".join(block.text.split())
        for block in extract_text_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<div>", "<b></i>", "<", "<p><b>"]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert extract_text_blocks("first" + piece * 40_000)[0].text.startswith("first")


def test_extracts_full_article_element_without_boilerplate(spark, tree):
    page = f"""<header><h1>{make_text(1, 3)}</h1></header><nav><li><a href="/">{make_text(2, 1)}</a></nav>
        <div>{make_text(3, 40)}</div>
        <article><h1>Title</h1><p>{make_text(4, 90)}<p>One.<div class="adSlot">{make_text(5, 30)}</div>
        <p><a href="/x">A link</a><form><p>{make_text(6, 30)}</form>
        <div id="comments"><article><p>{make_text(7, 60)}</article></div></article>
        <aside>{make_text(8, 70)}</aside><footer>{make_text(9, 25)}</footer>"""
    assert extract(spark, tree, [page]) == [f"Title\n{make_text(4, 90)}\nOne.\nA link"]


def test_falls_back_to_text_features_without_markup_hints(spark, tree):
    menu = "".join(f'<div><a href="/{n}">{make_text(n, 2)}</a></div>' for n in range(4))
    article = [make_text(10, 3), make_text(11, 45), make_text(12, 2), make_text(13, 70)]
    body = "".join(f"<div>{block}</div>" for block in article)
    pages = [
        f"{menu}<div>Sign in</div>{menu}{body}{menu}<div>Imprint</div>",
        menu,
        "",
        None,
    ]
    assert extract(spark, tree, pages) == ["\n".join(article), "", "", ""]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tree):
    pages = with_passthrough_columns(odd_docs).withColumn(
        "html", concat(lit("<main>"), "text")
    )
    texts = [
        row["text"]
        for row in collect_and_check_passthrough(extract_main_text(pages, tree))
    ]
    assert texts == [" ".join((row[1] or "").split()) for row in edge_case_rows()]
    assert extract_main_text(no_docs, tree, "text").collect() == []


def test_keeps_all_blocks_without_training_labels(spark):
    tree = fit_block_tree(
        create_local_df(spark, [(None, None)], "html string, main_text string")
    )
    assert extract(spark, tree, ["<nav>a</nav>b"]) == ["a\nb"]


def test_page_texts_query_returns_exact_article_text(spark, corpus_dir):
    result = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    assert len(result) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert result[page["page_id"]][1:] == (page["url"], text, len(text))
