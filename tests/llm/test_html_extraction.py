"""Tests for HTML parsing, inference (against brute force) and extraction from unseen synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.html_extraction import ContentModel
from meterhouse.llm.page_features import NUM_FEATURES, PageBatch
from meterhouse.llm.page_tree import MAX_DEPTH, parse_page
from meterhouse.llm.tree_model import Forest, TreeField, sum_product
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import make_documents_df, generate_text

LABELLED_SCHEMA = "html string, main_text string"
MARKUP_FRAGMENTS = (
    "<p> </p> <div </div> <li> <a href=x> <script> </svg> <!-- --> <![x <! &#x110000; & > word "
    "<span </span> hidden class=ad <x-y> </x-y> <h1> <label>"
)


def page(rng: random.Random) -> tuple[str, str]:
    def render_paragraphs(texts):
        return "".join(f"<p>{text}</p>" for text in texts)

    title, *body = (
        generate_text(rng, rng.choice([1, 8, 90])) for _ in range(rng.randint(2, 9))
    )
    menu = "".join(f"<li><a href='/'>{generate_text(rng, 1)}</a>" for _ in range(4))
    comments = "".join(
        f"<div>{render_paragraphs([generate_text(rng, 60)])}</div>"
        for _ in range(rng.randint(0, 4))
    )
    advert = f"<div class='ad'>{generate_text(rng, 20)}</div>" * rng.randint(0, 1)
    article = f"<h1>{title}</h1>{render_paragraphs(body[:1])}{advert}{render_paragraphs(body[1:])}"
    html = f"<ul>{menu}</ul><div>{article}</div><div id='comments'>{comments}</div><footer>end"
    return html, "\n\n".join([title, *body])


def run_extraction(spark, model, html_pages):
    rows = (
        make_documents_df(spark, enumerate(html_pages))
        .select("doc_id", model.main_text("text"))
        .collect()
    )
    return [text for _, text in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled_pages = [
        *(page(rng) for _ in range(60)),
        (None, ""),
        ("", ""),
        ("<p>x", None),
    ]
    return ContentModel.fit(
        create_literal_table(spark, labelled_pages * 2, LABELLED_SCHEMA), steps=200
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt;\n b<b>c</b><br>d&nbsp;&#x41;<p> <p>e", ["a &lt; bc d A", "e"]),
        ("<div>a<p>b</p>c<hr>d</div>e", list("abcde")),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<svg><title>t</title><text>x</text></svg>a<svg/><select><option>o</select>b",
            ["ab"],
        ),
        ("<![if x]>a < b</i></div><table><tr><td>c<td>d &amp", ["a < b", "c", "d &"]),
        ("<div><video><div>old browser</div>too</div>a", ["a"]),
        ("<p>a <span hidden>x <span>y</span> z</span>b <img hidden>c", ["a b c"]),
        ("<p>a <b style='display: none'>never closed<p>b", ["a", "b"]),
        ("<p>in <local-time>May</local-time> it rained", ["in May it rained"]),
        ("<title>never closed<p>a<div class='cut", ["a"]),
    ],
)
def test_parses_visible_text_into_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_unclosed_link_ends_with_parent_and_oversized_char_reference_is_replaced():
    nodes = parse_page(f"<li><a href=x>menu</li><p>text &#{'9' * 5000};")
    assert [(n.text, n.link_chars) for n in nodes if n.text] == [
        ("menu", 4),
        ("text \ufffd", 0),
    ]


@pytest.mark.parametrize(
    "html, names",
    [
        ("<p> <span class=ad>buy <span>this</span> now</span> </p>", ["ad"]),
        ("<p><span class=ad>Bought</span> or not, it stays</p>", []),
        ("<p><span class=ad>one</span><span>two</span></p>", []),
        ("<span class=ad></span><p>text", []),
        ("<site-footer id=end><p>2020</p></site-footer>", ["site-footer end"]),
    ],
)
def test_inline_and_custom_element_names_apply_only_to_fully_enclosed_blocks(
    html, names
):
    assert [node.names for node in parse_page(html) if node.names] == names


def test_page_features_are_independent_of_batching():
    rng = random.Random(2)
    html_pages = [
        b"<p>a<h3>last",
        b"<nav>first</nav>",
        None,
        *(page(rng)[0].encode() for _ in range(9)),
    ]
    unbatched = np.vstack([PageBatch([html]).features() for html in html_pages])
    assert np.array_equal(PageBatch(html_pages).features(), unbatched)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS.split()), max_size=20).map(" ".join))
def test_arbitrary_markup_produces_valid_tree_with_finite_features(html):
    batch = PageBatch([html.encode(), None, b"\xff"])
    assert (batch.forest.parent < np.arange(len(batch.nodes))).all()
    assert batch.features().shape == (len(batch.nodes), NUM_FEATURES)
    assert np.isfinite(batch.features()).all()


def test_sum_product_marginals_match_brute_force():
    parent = np.array([-1, 0, 0, 1, 1, 4, -1])
    depth = np.array([0, 1, 1, 2, 2, 3, 0])
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(7, 3))
    pairwise = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    edge_marginals = np.zeros((3, 3))
    for states in product(range(3), repeat=7):
        one_hot = np.eye(3)[list(states)]
        pair_counts = one_hot[parent[parent >= 0]].T @ one_hot[parent >= 0]
        weight = np.exp((unary * one_hot).sum() + (pairwise * pair_counts).sum())
        marginals = marginals + weight * one_hot
        edge_marginals = edge_marginals + weight * pair_counts
    actual = sum_product(Forest(parent, depth), unary, pairwise)
    assert actual[0] == pytest.approx(marginals / marginals[0].sum())
    assert actual[1] == pytest.approx(edge_marginals / marginals[0].sum())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 1])
    labels = np.array([2, 1, 0, 1])
    features = rng.normal(size=(4, 5))
    shapes = {"hidden": (5, 6), "unary": (6, 3), "pairwise": (3, 3)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def loss(hidden, unary, pairwise):
        node_scores = np.maximum(features @ hidden, 0) @ unary
        states = np.array([labels, *product(range(3), repeat=4)])
        edge_scores = pairwise[states[:, parent[1:]], states[:, 1:]]
        scores = node_scores[range(4), states].sum(axis=1) + edge_scores.sum(axis=1)
        return (np.logaddexp.reduce(scores[1:]) - scores[0]) / 4

    gradients = TreeField(weights).gradient(
        Forest(parent, np.array([0, 1, 1, 2])), features, labels
    )
    for name, shape in shapes.items():
        step = 1e-6 * rng.normal(size=shape)
        loss_delta = loss(**weights | {name: weights[name] + step}) - loss(**weights)
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_extracts_exact_article_text_from_unseen_pages(spark, model):
    rng = random.Random(1)
    html_pages, expected_texts = zip(*(page(rng) for _ in range(100)))
    assert (
        sum(map(str.__eq__, run_extraction(spark, model, html_pages), expected_texts))
        >= 98
    )


def test_extracts_empty_deeply_nested_and_long_pages_without_truncation(spark, model):
    blocks = [f"paragraph number {i}" for i in range(40_000)]
    long_page = "<div><h1>Title</h1>" + "".join(f"<p>{block}" for block in blocks)
    nested_page = "<div>" * 20 * MAX_DEPTH + "<h1>Title</h1><p>At the very bottom"
    actual = run_extraction(
        spark, model, [None, "", "<script>x</script>", long_page, nested_page]
    )
    assert actual == [
        "",
        "",
        "",
        "\n\n".join(["Title", *blocks]),
        "Title\n\nAt the very bottom",
    ]
    assert run_extraction(spark, model, []) == []


def test_untrained_model_keeps_all_text(spark):
    untrained_model = ContentModel.fit(create_literal_table(spark, [], LABELLED_SCHEMA))
    assert run_extraction(spark, untrained_model, ["<nav>a</nav><p>b"]) == ["a\n\nb"]
