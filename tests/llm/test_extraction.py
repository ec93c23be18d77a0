"""Tests for main-text extraction on hand-written synthetic pages not seen during training."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import values_sorted_by, random_text, table
from tests.support import read_stored_rows, values
from tunelens.llm import queries
from tunelens.llm.extraction import annotate_pages, extract_main_text, fit_extractor
from tunelens.llm.extraction.boosting import fit_trees
from tunelens.llm.extraction.dom import parse_pages
from tunelens.llm.extraction.extractor import decode

# TITLE and BODY are placeholders for the article; LINKS, FEW, SOME and MANY become boilerplate.
SITE_TEMPLATES = {
    "landmarks": """<header><a href=/>FEW</a><nav>LINKS</nav></header><main><article><h1>TITLE</h1>
        BODY</article><section id=comments><h2>FEW</h2><article><p>MANY</article><article><p>MANY
        </article></section></main><aside><h3>FEW</h3><p>MANY</p></aside>
        <footer><p>SOME</footer>""",
    "class names": """<div id=cookieBanner>SOME<button>OK</button></div><div class=top-menu>LINKS
        </div><div class="page has-sidebar"><div class=post-content><h1>TITLE</h1>BODY</div>
        <div class=sidebar><p>MANY</p>LINKS</div></div><div class=site-footer>SOME</div>""",
    "no names": """<div class=x1>LINKS</div><div class=x2><div class=x3><h1>TITLE</h1>BODY</div>
        <div class=x4><h4>FEW</h4>LINKS</div></div><div class=x5>&copy; SOME</div>""",
    "nameless comments": """<div>LINKS</div><div><h1>TITLE</h1>BODY</div><div><h3>FEW</h3>
        <div><b>FEW</b><p>MANY</p></div><div><b>FEW</b><p>SOME</p></div></div><div>SOME</div>""",
    "table": """<table><tr><td colspan=2><a href=/>FEW</a> | <a href=/>FEW</a><tr><td>LINKS
        <td><h1>TITLE</h1>BODY<tr><td colspan=2>&copy; SOME</table>""",
    "sections": """<header><h1>FEW</h1><p>SOME</p></header><nav>LINKS</nav><main><h1>TITLE</h1>
        <div class=ad>SOME</div><section class="text share-target">BODY</section>
        <div class=comments-content><p>MANY</div></main><footer>SOME</footer>""",
    "clutter inside": """<nav>LINKS</nav><article><header><h1>TITLE</h1></header>
        <div class=ad-slot>SOME</div>BODY<form><label>SOME</label><input></form><aside>SOME</aside>
        <div class=comments><p>MANY</p></div></article>""",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(i, None, f"<p>{random_text(rng, 300)}") for i in range(20)] + [
        (None,),
        (21, "", "<br>"),
    ]
    return fit_extractor(annotate_pages(table(spark, "pages", rows)))


def extract(spark, model, pages):
    pages_df = table(
        spark, "pages", [(page_id, None, page) for page_id, page in enumerate(pages)]
    )
    return values_sorted_by(
        extract_main_text(pages_df.withColumn("text", F.lit(1)), model),
        "text",
        "page_id",
    )


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_article_from_unseen_layouts(spark, model, site):
    rng, pages, articles = random.Random(1), [], []

    def fill_placeholder(match):
        if match[0] == "LINKS":
            return f"<ul>{''.join(f'<li><a href=/>{random_text(rng, 2)}</a>' for _ in range(5))}</ul>"
        return random_text(rng, {"FEW": 2, "SOME": 14, "MANY": 45}[match[0]])

    for _ in range(30):
        title, *body = [random_text(rng, 6)] + [
            random_text(rng, rng.choice([3, 20, 60])) for _ in range(rng.randint(2, 8))
        ]
        page = re.sub(
            "LINKS|FEW|SOME|MANY", fill_placeholder, SITE_TEMPLATES[site]
        ).replace("TITLE", title)
        pages.append(page.replace("BODY", "".join(f"<p>{block}</p>" for block in body)))
        articles.append("\n".join([title, *body]))
    assert np.mean(np.array(extract(spark, model, pages)) == articles) >= 0.9


def test_edge_case_pages_return_full_or_empty_text(spark, model):
    blocks = [random_text(random.Random(seed), 30) for seed in range(5_000)]
    long_page = f"<article><h1>Long</h1><p>{'<p>'.join(blocks)}</article>"
    pages = [
        None,
        "",
        "<script>only()</script>",
        "<div>" * 20_000,
        long_page,
        long_page,
    ]
    assert extract(spark, model, pages) == [
        "",
        "",
        "",
        "",
        *["\n".join(["Long", *blocks])] * 2,
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a \n\t b&nbsp;c <b>d</b>e</p>", ["a b c de"]),
        ("<p>&amp;lt; &#x1F600; &copy; &unknown; a < b", ["&lt; 😀 © &unknown; a < b"]),
        ("<P><b>one<BR><p>two</p>three</div></p>four", ["one", "two", "three", "four"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->d',
            ["d"],
        ),
        (
            '<p>a<span hidden><span>b</span>c</span>d<div style="display: none"><p>e</div>',
            ["ad"],
        ),
        (
            '<![if x]><a title="a>b">c</a><![odd[ ]]><div><select><option>d</div>e',
            ["c", "e"],
        ),
        ('<p>cut off <a href="x', ["cut off"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
        pytest.param(f"a&#{'9' * 5_000};b", ["a\ufffdb"], id="overlong reference"),
    ],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert [node.text for node in parse_pages([page]) if node.text] == blocks


def test_decode_returns_optimal_consistent_labels():
    nodes = parse_pages(["<div><p>a</p><ul><li>b<li></ul></div>c<br>d"])

    def is_consistent(keep_mask):
        required_parents = {
            node.parent for node, is_kept in zip(nodes, keep_mask) if is_kept
        }
        return all(
            node.text or keep_mask[i] == (i in required_parents)
            for i, node in enumerate(nodes)
        )

    valid_masks = list(
        filter(is_consistent, itertools.product([False, True], repeat=len(nodes)))
    )
    for log_odds in np.random.default_rng(0).normal(size=(200, len(nodes))):
        assert tuple(decode(nodes, log_odds)) == max(valid_masks, key=log_odds.dot)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0) != (features[:, 1] > 0.5)
    trees = fit_trees(features[:3_000], labels[:3_000], trees=40, depth=3)
    assert ((trees.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, page in values(
        read_stored_rows(sample_dir, "pages"), "page_id", "html"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    actual = queries.page_main_text(spark, sample_dir)
    assert values(actual, "page_id", "text", "n_chars") == expected
