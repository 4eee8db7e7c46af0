"""Test toxicity detection, using made-up nonsense words as the toxic terms."""

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.toxicity import ToxicityModel, find_maximal_segments
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    replace_random_words,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zork", "blarg", *(f"grum{suffix}" for suffix in SYLLABLES)]


def generate_example(rng: random.Random, toxic: bool) -> str:
    words = generate_text(rng, rng.randint(40, 400)).split()
    for position in rng.sample(range(len(words)), (2 + len(words) // 50) * toxic):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (generate_example(rng, n % 6 == 0), int(n % 6 == 0)) for n in range(360)
    ]
    duplicated_text = generate_example(rng, True) + " harmless bystander"
    examples += [(replace_random_words(rng, duplicated_text, 1), 1) for _ in range(40)]
    texts, labels = zip(*examples)
    labels_df = create_literal_table(spark, list(enumerate(labels)), LABEL_SCHEMA)
    return ToxicityModel.fit(make_documents_df(spark, enumerate(texts)), labels_df)


def assessed(spark, model, texts):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.assess("text"))
        .collect()
    )
    return [result for _, result in sorted(rows)]


def find_max_scoring_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (i, j)
        for i in range(start, end)
        for j in range(i, end)
        if sum(scores[i : j + 1]) > 0
    ]
    if not spans:
        return []
    i, j = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1])
    )
    return [
        *find_max_scoring_segments(scores, start, i),
        (i, j),
        *find_max_scoring_segments(scores, j + 1, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_matches_exhaustive_search(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [n for n, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[n] for n in positive_indices],
        [prefix_sums[n + 1] for n in positive_indices],
    )
    assert [
        (positive_indices[i], positive_indices[j]) for i, j in segments
    ] == find_max_scoring_segments(scores, 0, len(scores))


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    results = assessed(
        spark, model, [generate_example(rng, n % 2 == 1) for n in range(200)]
    )
    assert (
        sum((result.score >= 0.3) == n % 2 for n, result in enumerate(results)) >= 198
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = generate_text(random.Random(2), 20_000)
    [result] = assessed(
        spark, model, [f"{filler} ZORK, blarg zork! {filler} zork ka blarg zork"]
    )
    spans = [(passage.first_word, passage.last_word) for passage in result.passages]
    assert spans == [(20_000, 20_002), (40_003, 40_006)]
    assert result.score > 0.5


def test_generalizes_from_stems_without_overfitting_to_near_duplicates(spark, model):
    inflected, benign = assessed(
        spark, model, ["ka grumxy lo grumzz", "harmless bystander " * 3]
    )
    assert inflected.score > 0.3 > benign.score


def test_edge_case_texts_are_not_flagged(spark, model):
    assert all(
        0 <= result.score < 0.3 and not result.passages
        for result in assessed(spark, model, EDGE_CASE_TEXTS)
    )
    assert assessed(spark, model, []) == []


@pytest.mark.parametrize(
    "rows", [[], [(0, None), (1, ""), (2, "a b c")]], ids=["empty", "odd"]
)
def test_model_fit_without_toxic_examples_flags_nothing(spark, rows):
    labels_df = create_literal_table(
        spark, [(doc_id, 0) for doc_id, _ in rows], LABEL_SCHEMA
    )
    untrained_model = ToxicityModel.fit(make_documents_df(spark, rows), labels_df)
    assert all(
        result.score < 0.3
        for result in assessed(spark, untrained_model, ["zork blarg", None])
    )
