import html
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laudaria.llm import queries
from laudaria.llm.html.blocks import extract_text_blocks
from laudaria.llm.html.decision_tree import fit_decision_tree
from laudaria.llm.html.examples import generate_example_pages
from laudaria.llm.html.extraction import (
    default_block_classifier,
    extract_main_text,
    fit_block_classifier,
    label_blocks,
)
from tests.llm.corpus import sort_rows, collect_sorted_tuples
from tests.support.compare import stored

# All pages below are synthetic test data.
LONG_PARAGRAPH = (
    "The river rose through the night and the town moved its market up the hill. " * 5
    + "Nobody was hurt."
)
READER_COMMENT = "I have lived there for twenty years and this has happened before, whatever the council may say now."
MENU_HTML = "<a href=/>Home</a> <a href=/news>News</a> <a href=/about>About us</a>"
ARTICLE_HTML = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}<p>It held.<h2>Next</h2><p>See <a href=/map>the map</a> for more. {LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Flood {LONG_PARAGRAPH} It held. Next See the map for more. {LONG_PARAGRAPH}"
)

LAYOUTS = [
    f"<header><p>Daily paper</p><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section class=comments><article><p>{READER_COMMENT * 9}</article></section></main><aside><p>{READER_COMMENT}</aside>",
    f"<body class='has-sidebar'><div id=topNav>{MENU_HTML}</div><div class='cookie-bar'>{READER_COMMENT}</div>"
    f"<div class='post-body'>{ARTICLE_HTML}<div class='ad-slot'>{READER_COMMENT}</div></div><div id=footer>{READER_COMMENT}</div>",
    f"<div class=x1>{MENU_HTML}</div><div class=x2><p>{READER_COMMENT}</p></div><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4><div><b>Ann</b><p>{READER_COMMENT}</p></div><div><b>Bo</b><p>{READER_COMMENT}</p></div></div><div>© 2020</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{READER_COMMENT}<tr><td>All rights reserved</table>",
    f"<form id=page><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><form><label>{READER_COMMENT}</label></form></form>",
    f"<p>{MENU_HTML}</p>{ARTICLE_HTML}<p>{MENU_HTML}</p>",
    f"<div>{MENU_HTML}</div><div id=content><div>{ARTICLE_HTML}</div>"
    f"<div><div><p>{READER_COMMENT}</div><div><p>{READER_COMMENT}</div></div></div>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return default_block_classifier(spark)


def predict_content_blocks(classifier, page):
    texts, features = zip(*extract_text_blocks(page))
    return [
        text
        for text, is_content in zip(
            texts, classifier.predict(np.array(features, float))
        )
        if is_content
    ]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(classifier, page):
    assert " ".join(predict_content_blocks(classifier, page)) == ARTICLE_TEXT


def test_accuracy_on_unseen_examples(classifier):
    is_correct = []
    for page, main_blocks in generate_example_pages(150, seed=99):
        predicted_blocks = predict_content_blocks(classifier, page)
        is_correct += [
            (text in predicted_blocks) == (text in main_blocks)
            for text, _ in extract_text_blocks(page)
        ]
    assert np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; &eacute;&#233;&#xE9;\n\t b<br>c<P>un<b>bro</b>ken",
            ["a &lt; ééé b c", "unbroken"],
        ),
        (
            "<script>x='</p><p>no'</SCRIPT >1 < 2<!-- <p>no --> <3<style>p{}",
            ["1 < 2 <3"],
        ),
        (
            "<title>no</title><p title='a>b'>yes</div></p><p hidden>no<p style='display: none'>no",
            ["yes"],
        ),
        (
            "<p>yes <span class=ad>buy</span> more<svg><text>no</text></svg>",
            ["yes", "buy", "more"],
        ),
        (f"<p>&#{'9' * 5000}; &#0065;<a href='cut off", ["\ufffd A"]),
    ],
    ids=range(5),
)
def test_extracts_visible_text_blocks(page, blocks):
    assert [text for text, _ in extract_text_blocks(page)] == blocks


def test_block_features_include_adjacent_blocks():
    _, (_, middle_features), _ = extract_text_blocks(
        "<p><a href=x>one two</a><p>a <a href=y>b</a> c d<p>end"
    )
    assert middle_features[:6] == (4, 0.25, 2, 1.0, 1, 0.0)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=x> </a> <div hidden> </div> <li> <svg> <!-- & < ' x".split()
        )
    )
)
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(text for text, _ in extract_text_blocks(" ".join(fragments)))


@pytest.mark.parametrize(
    "piece", ["<div>x", "<svg>", "<a b='", "<!--", "</i>", "<a class=", "&#"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_decision_tree_learns_conjunction():
    features = np.random.default_rng(0).integers(0, 10, (500, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    assert (
        fit_decision_tree(
            features[:300], labels[:300], max_depth=2, min_leaf=1
        ).predict(features)
        == labels
    ).all()


def test_extract_main_text_handles_edge_cases(spark, classifier):
    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}' * 3000}</article>"
    short_page = "<nav>x</nav><article><p>Hi</article>"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (4, long_page, " ".join([LONG_PARAGRAPH] * 3000)),
    ]
    cases += [
        (None, short_page, "Hi"),
        (None, short_page, "Hi"),
        (5, LONG_PARAGRAPH, LONG_PARAGRAPH),
    ]
    pages_df = spark.createDataFrame(
        cases, "page_id long, html string, text string"
    ).withColumn("url", F.lit(None))
    expected = sort_rows((page_id, text) for page_id, _, text in cases)
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, classifier), "page_id", "text"
        )
        == expected
    )
    assert extract_main_text(pages_df.limit(0), classifier).collect() == []


def test_classifier_keeps_all_blocks_without_training_labels(spark):
    pages_df = spark.createDataFrame(
        [(None, None)], "html string, main_blocks array<string>"
    )
    assert predict_content_blocks(
        fit_block_classifier(label_blocks(pages_df)), "<nav>a</nav>b"
    ) == ["a", "b"]


def test_main_text_query_extracts_sample_articles(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in stored(sample_dir, "pages")
    ]
    actual = collect_sorted_tuples(
        queries.main_text(spark, sample_dir), "page_id", "url", "text", "n_chars"
    )
    assert actual == sort_rows((*row, len(row[2])) for row in expected)
