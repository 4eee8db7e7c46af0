"""Tests for the quality classifier: gradients, accuracy on unseen texts, and edge cases."""

import random

import numpy as np
import pytest

from meterhouse.llm import quality
from meterhouse.llm.quality import QualityModel
from meterhouse.llm.training import sample_labelled_docs
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_example(rng: random.Random, is_high_quality: bool) -> str:
    """Generate a random text, appending one junk passage for a low-quality example."""
    junk = (
        ""
        if is_high_quality
        else " " + " $$$ ".join(generate_text(rng, 40).upper().split())
    )
    return generate_text(rng, rng.randint(100, 900)) + junk


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [(n, generate_example(rng, n % 3 > 0)) for n in range(240)]
    )
    labels_df = create_literal_table(
        spark, [(n, min(n % 3, 1)) for n in range(240)], LABEL_SCHEMA
    )
    return QualityModel.fit(docs_df, labels_df)


def assessed(spark, model, texts):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.assess("text"))
        .collect()
    )
    return [result for _, result in sorted(rows)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, w.shape)
        for name, w in quality._init_weights(rng).items()
    }
    bags = (rng.random((9, quality.NUM_FEATURES)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])

    def loss(overrides):
        score = quality._AttentionPass(weights | overrides, *bags).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in (
        quality._AttentionPass(weights, *bags).gradient(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_detects_single_junk_passage_in_unseen_texts(spark, model):
    rng = random.Random(1)
    results = assessed(
        spark, model, [generate_example(rng, n % 2 == 1) for n in range(100)]
    )
    assert sum((result.score >= 0.7) == n % 2 for n, result in enumerate(results)) >= 98
    assert all(sum(result.attention) == pytest.approx(1) for result in results)
    assert all(
        np.argmax(negative.attention) == len(negative.attention) - 1
        for negative in results[::2]
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    results = assessed(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= result.score <= 1 for result in results)
    assert results[0].score == pytest.approx(results[1].score)
    assert len(results[-1].attention) == -(
        -len(EDGE_CASE_TEXTS[-1]) // quality.PASSAGE_BYTES
    )
    assert assessed(spark, model, []) == []


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = QualityModel.fit(
        make_documents_df(spark, []), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert [
        result.score for result in assessed(spark, untrained_model, ["text", None])
    ] == [0.5, 0.5]


def test_sample_has_one_row_per_unambiguously_labelled_document(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    labels_df = create_literal_table(spark, label_rows, LABEL_SCHEMA)
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df, "quality", 10),
        [(1, 1, "b"), (2, 0, None)],
    )
    assert sample_labelled_docs(docs_df, labels_df, "quality", 1).count() == 1
