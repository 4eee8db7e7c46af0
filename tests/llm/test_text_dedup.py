"""Test SetSketch and near-duplicate grouping against exact sets and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterhouse.llm import set_sketch
from meterhouse.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows


def compute_sketches(*sets):
    return set_sketch.build_sketches(
        np.concatenate(sets), np.array(list(map(len, sets))), 240
    )


def elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def brute_force_groups(texts, shingle_size):
    shingle_sets = []
    for words in (plain_words(text, r"[^\x20\x09-\x0D]+") for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and group_ids[i] != group_ids[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("size", [1, 5, 3000])
def test_merged_sketches_equal_sketch_of_union(size):
    left, right = elements(size), elements(40, seed=1)
    first, second, union, empty = compute_sketches(
        left, right, np.concatenate((right, left)), left[:0]
    )
    assert (set_sketch.merge_sketches(first, second) == union).all()
    assert first.all() and not empty.any()


@pytest.mark.parametrize("only_one, only_other", [(0, 100), (50, 50), (200, 200)])
def test_jaccard_estimate_is_unbiased_and_keeps_pairs_at_threshold(
    only_one, only_other
):
    unions = [elements(400 + only_one + only_other, seed) for seed in range(200)]
    sides = [union[: 400 + only_one] for union in unions], [
        union[only_one:] for union in unions
    ]
    sizes = (np.array(list(map(len, side))) for side in sides)
    estimate = set_sketch.JaccardLikelihood(
        *(compute_sketches(*side) for side in sides), *sizes
    )
    true_jaccard = 400 / len(unions[0])
    assert estimate.similarity.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert set(estimate.may_reach(0.8, 5)) == {true_jaccard >= 0.8}


@pytest.mark.parametrize(
    "block_shingles", [1 << 20, 1 << 14], ids=["whole buckets", "cut buckets"]
)
def test_groups_match_brute_force(spark, as_if_large, block_shingles):
    rng = random.Random(0)
    original = generate_text(rng, 140)
    prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boundary_words = generate_text(rng, 103).split()
    texts = [
        *(replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(150)),
        *(f"{prefix} {generate_text(rng, rng.randint(3, 30))}" for _ in range(60)),
        *chain,
        *(" ".join(boundary_words[:length]) for length in (103, 83, 66)),
        *("One two", "one\tTWO", "one two three", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, enumerate(texts))
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(4, block_shingles=block_shingles)
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_groups(texts, 4))


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(random.Random(seed), 60) for seed in range(3))
    expected = [(1, first), (1, second), (None, third), (3, None), (4, None)]
    docs_df = make_documents_df(
        spark, [*expected, *expected, (2, first + " more"), (None, second)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
