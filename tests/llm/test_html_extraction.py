"""Tests for HTML main-text extraction, using synthetic pages."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    assert_columns_unchanged,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.llm.html_extraction import extract_main_text, fit_content_model
from wattledger.llm.page_tree import parse_page
from wattledger.llm.queries import html_extraction
from wattledger.llm.starter_pages import generate_starter_pages
from wattledger.llm.tree_model import LAYOUT, STATES, Forest

FIRST = prose(1, 40)
SECOND = prose(2, 50)
OTHER = prose(3, 60)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""
        <header><h1>The Site</h1><nav>{MENU}</nav></header><div id="cookieNotice"><p>{OTHER}</p></div>
        <main><article><header><h1>Title</h1></header><p>{FIRST}</p><aside><p>{OTHER}</p></aside><p>{SECOND}</p>
        <footer>Filed under news</footer></article>
        <section id="comments"><h2>Comments</h2>{f'<article><p>{OTHER}</p></article>' * 300}</section></main>
        <footer><p>{OTHER}</p></footer>""",
    "named": f"""
        <div class="page has-sidebar"><div class="topbar">{MENU}</div><div class="row"><div class="col post">
        <h1>Title</h1><div class="entry-content"><p>{FIRST}</p><div class="ad-slot">{OTHER}</div><p>{SECOND}</p></div>
        <div class="comment-list"><div class="comment-body"><p>{OTHER}</p></div></div></div>
        <div class="col sidebar"><h3>About</h3><p>{OTHER}</p></div></div>
        <form><p>{OTHER}</p><input name="mail"><button>Send</button></form></div>""",
    "unnamed": f"<div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div>{MENU}</div></div><div>© <a href='/'>Site</a></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td><a href='/'>Back to the start</a></table>",
    "bare": ARTICLE_HTML,
    "cut short": f"<nav>{MENU}</nav><article><h1>Title</h1><p><b>{FIRST}<br><p>{SECOND}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_starter_pages(spark))


def pages(spark, *html_docs):
    return spark.createDataFrame(
        list(enumerate(html_docs)), "page_id bigint, html string"
    )


def extract_text_blocks(page):
    return [node.text for node in parse_page(page) if node.text]


def test_query_extracts_article_from_each_stored_page(spark, large_data_dir):
    expected = []
    for page in read_stored_rows(large_data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(words) for words in block_words if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(html_extraction(spark, large_data_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(spark, model, layout):
    [row] = extract_main_text(pages(spark, LAYOUTS[layout]), model).collect()
    assert row.text == f"Title\n{FIRST}\n{SECOND}"


def test_precision_and_recall_on_held_out_pages(spark, model):
    held_out_df = generate_starter_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "wanted"
    )
    rows = extract_main_text(held_out_df, model).collect()
    pairs = [(set(row.text.splitlines()), set(row.wanted.splitlines())) for row in rows]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives >= 0.98 * sum(
        len(predicted) for predicted, _ in pairs
    ) and true_positives >= 0.98 * sum(len(expected) for _, expected in pairs)


def test_training_labels_determine_extracted_text(spark):
    page = f"<article><p>{FIRST}</p></article><aside><p>{SECOND}</p></aside>"
    labelled_df = spark.createDataFrame(
        [(page, SECOND), (None, "x"), (page, None), ("", "")],
        "html string, text string",
    )
    assert (
        extract_main_text(pages(spark, page), fit_content_model(labelled_df))
        .first()
        .text
        == SECOND
    )
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(labelled_df.limit(0))


def test_message_passing_matches_brute_force_marginals():
    parents = [0, 0, 0, 1, 1, 3]
    forest = Forest([[0], parents], [[0], [0, 1, 1, 2, 2, 3]])
    scores = np.random.default_rng(0).normal(size=(7, 3, 3))
    potentials = (
        np.exp(scores) / np.exp(scores).sum(axis=2, keepdims=True) ** forest.damping
    )[1:]
    expected = np.zeros((6, 3, 3))
    for states in itertools.product(STATES, repeat=6):
        edges = range(6), [LAYOUT, *(states[parent] for parent in parents[1:])], states
        expected[edges] += potentials[edges].prod()
    assert forest.pair_marginals(scores)[1:] == pytest.approx(
        expected / expected[0].sum()
    )


def test_parser_decodes_entities_and_normalizes_whitespace():
    page = """<title>t</title><script>var p = "<p>no</p>";</script><style>p{}</style><![if !IE]><!-- <p>no</p> -->
        <p> a&amp;lt;b\n&#233;<i>t</i>é <br>1 < 2&nbsp;</p></div>tail<svg><title>no</title></svg><p title="a>b">end"""
    assert extract_text_blocks(page) == ["a&lt;b été 1 < 2", "tail", "end"]


def test_handles_edge_case_pages(spark, model):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST}' * 20_000}</article>"
    edge_case_df = pages(
        spark, None, "", "<", "<div>" * 3_000, ARTICLE_HTML, ARTICLE_HTML, long_page
    )
    extracted_df = extract_main_text(with_conflicting_columns(edge_case_df), model)
    rows = extracted_df.collect()
    assert [row.text for row in rows[:2] + rows[3:4]] == ["", "", ""] and rows[
        4
    ].text == rows[5].text
    assert rows[6].text == "\n".join([FIRST] * 20_000)
    assert_columns_unchanged(rows)
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(pages(spark), model).collect() == []
