"""Test message passing against brute-force enumeration, and main text extraction on held-out synthetic pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starload.llm.html_extraction import (
    ContentModel,
    DomForest,
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from starload.llm.html_layouts import generate_synthetic_pages
from starload.llm.html_tree import parse_html

FIRST_PARAGRAPH = (
    "The harbour wall was finished in the autumn, after three summers of work by the whole village. "
    * 2
    + "So."
)
SECOND_PARAGRAPH = (
    "Boats can now land in any wind, and the market has moved down to the quay to be near them. "
    * 3
    + "End."
)
COMMENT = (
    "I grew up there and remember the old wall very well, it was a wonderful place to fish from. "
    * 4
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
ARTICLE_BLOCKS = ["A new wall", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
BODY = f"<p>{FIRST_PARAGRAPH}<p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"

PAGES = {
    "semantic": f"""<header><h1><a href=/>The Gazette</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <h1>A new wall</h1><p>{FIRST_PARAGRAPH}</p><aside>Read our guide to the coast and its many villages</aside><p>Yes.</p>
        <div class=ad-unit>Fine ropes at half the price, this week only</div><p>{SECOND_PARAGRAPH}</p>
        <section id=comments><h2>3 thoughts</h2>{f"<article><p>{COMMENT}</p></article>" * 3}</section>
        </article></main><footer><p>The Gazette has been printed on the quay since the flood.</p></footer>""",
    "classes": f"""<div id=cookieBar>We store small files on your device to remember you. <button>OK</button></div>
        <div class="page with-sidebar"><div class=menu><ul>{LINKS}</ul></div><div class=post><h1>A new wall</h1>
        <div class=post-body>{BODY}</div></div><div class=sidebar><h3>About</h3><p>{COMMENT}</p></div>
        <div class=comments>{f"<div class=comment><b>Kim</b><p>{COMMENT}</p></div>" * 200}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><h1>A new wall</h1>{BODY}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div><div>© The Gazette</div>""",
    "table": f"""<form><table><tr><td><ul>{LINKS}</ul><td><h1>A new wall</h1>{BODY}
        <tr><td>© The Gazette. <a href=/>Privacy</a></table></form>""",
    "deep": f"<nav>{'<div>' * 3000}Home</nav><article><h1>A new wall</h1>{BODY}",
    "long thread": f"<div class=content><h1>A new wall</h1>{BODY}</div><div id=comments>{f'<p>{COMMENT}' * 300}</div>",
    "site name": f"<header><h1>The Gazette</h1></header><main><h2>A new wall</h2>{BODY}</main>",
    "wrapped paragraphs": "<article><h1>A new wall</h1>"
    + "".join(f"<div><div><p>{block}</p></div></div>" for block in ARTICLE_BLOCKS[1:]),
    "nested sections": f"""<main><h1>A new wall</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Yes.</h2><section><p>{SECOND_PARAGRAPH}</p></section></section></main><footer>{COMMENT}</footer>""",
    "state classes": f"""<div class=has-sidebar><article class="post tag-social comments-open"><h1>A new wall</h1>
        {BODY}</article><div class=sidebar><p>{COMMENT}</p></div></div><div>© The Gazette, printed on the quay</div>""",
    "glued names": f"""<div id=topnav><ul>{LINKS}</ul></div><div id=maincontent><h1>A new wall</h1>{BODY}
        <div class=adbox>Fine ropes at half the price</div></div><ol class=commentlist>{f"<li>{COMMENT}" * 9}</ol>
        <div id=sitefooter>{COMMENT}</div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


def run_extraction(spark, model, pages):
    rows = [(None, None, html, 1) for html in pages]
    pages_df = spark.createDataFrame(
        rows, "page_id int, url string, html string, text int"
    )
    return [
        row.text for row in extract_main_text(pages_df.coalesce(1), model).collect()
    ]


def test_marginals_match_brute_force_enumeration():
    forest = DomForest(
        [
            parse_html("<div><p>a</p><p>b</p></div>c"),
            parse_html(""),
            parse_html("<h1>d"),
        ]
    )
    rng = np.random.default_rng(0)
    model = ContentModel(
        rng.normal(size=forest.features.max() + 1) / 3, rng.normal(size=5)
    )
    states = np.array(list(product((0, 1), repeat=len(forest.parents))))
    edge_states = (
        states
        * states[:, forest.parents]
        * ~np.isin(np.arange(len(forest.parents)), forest.bounds)
    )
    potentials = np.exp(
        states @ model.weights[forest.features].sum(axis=0)
        + edge_states @ model.couplings[forest.kinds]
    )
    assert np.allclose(
        model.marginals(forest),
        [
            potentials @ states / potentials.sum(),
            potentials @ edge_states / potentials.sum(),
        ],
    )


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<title>t</title><p>a&amp;b &lt;i&gt;&#x41;<b>c</b>\n d<br>e<p>f",
            ["a&b <i>Ac d e", "f"],
        ),
        (
            '<script>var t="</p>"</script><style>p{}</style><!-- c --><p hidden>h</p>x',
            ["x"],
        ),
        (
            "<p>a<span style='display: none'><span>b</span>c</span>d<svg><p>e</svg>f</p>",
            ["adf"],
        ),
        (
            "</div></p><![odd]><ul><li>a<li>b<ul><li>c</ul></ul>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parse_html_extracts_visible_text_runs(html, runs):
    assert [node.text for node in parse_html(html) if node.text] == runs


def test_extracts_main_text_across_layouts(spark, model):
    actual = run_extraction(spark, model, PAGES.values())
    assert dict(zip(PAGES, actual)) == dict.fromkeys(PAGES, "\n\n".join(ARTICLE_BLOCKS))


def test_generalizes_to_held_out_layouts(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 300, seed=1), model, keep=["main_text"]
    ).collect()
    pairs = [
        (set(page.main_text.split("\n\n")), set(page.text.split("\n\n")))
        for page in pages
    ]
    assert sum(len(expected & actual) for expected, actual in pairs) > 0.97 * sum(
        len(expected | actual) for expected, actual in pairs
    )


def test_handles_edge_case_pages(spark, model):
    pages = [
        None,
        "",
        f"<nav><ul>{LINKS}</ul></nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
    ]
    assert run_extraction(spark, model, pages) == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]


def test_labels_only_pages_with_unambiguous_markup(spark):
    pages_df = spark.createDataFrame(
        [*enumerate(PAGES.values()), (None, None)], "page_id int, html string"
    )
    expected = {
        PAGES[name]: "\n\n".join(ARTICLE_BLOCKS)
        for name in ("semantic", "deep", "site name", "state classes")
    }
    assert dict(label_by_markup(pages_df.coalesce(1)).collect()) == expected


def test_learns_title_from_article_when_repeated_in_breadcrumbs(spark):
    page = f"<div class=breadcrumbs>A new wall</div><div><ul>{LINKS}</ul></div><div><h1>A new wall</h1>{BODY}</div>"
    train_df = spark.createDataFrame(
        [(page, "\n\n".join(ARTICLE_BLOCKS))] * 5, "html string, main_text string"
    )
    unseen_page = page.replace("A new wall", "Home", 1)
    assert run_extraction(
        spark, train_content_model(train_df.coalesce(1)), [unseen_page]
    ) == ["\n\n".join(ARTICLE_BLOCKS)]
