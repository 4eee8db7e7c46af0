"""Tests for the positional index, checked against a brute-force sliding window search."""

import random

import pytest

from meterhouse.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, plain_words
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def sliding_window_search(text, items, window_size):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, terms in (
        (item_id, plain_words(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(terms))
        ngrams = {tuple(terms[i : i + length]) for i in range(len(terms) - length + 1)}
        for start in range(len(words) - length + 1 if set(terms) & set(words) else 0):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), sorted(matched_ids - {None}), sorted(matched_positions)


def test_contamination_matches_sliding_window_search(spark, as_if_large):
    rng = random.Random(0)

    def random_text(num_words):
        words = rng.choices(
            ["the", "THE", "of", "É", "é", "x9"], [5, 2, 3, 1, 1, 1], k=num_words
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, random_text(rng.randint(4, 14))) for n in range(8)]
    items += [items[0], (1, random_text(9)), (None, "no id")]
    items += [(20, "X"), (21, "..."), (22, None), (23, "x y")]
    rows = [
        *enumerate(
            [random_text(rng.randint(0, 60)) for _ in range(120)] + EDGE_CASE_TEXTS
        )
    ]
    rows += [rows[0], (1, items[2][1]), (None, "No-id")]
    report_df = find_contamination(
        make_documents_df(spark, rows),
        create_literal_table(spark, items, ITEM_SCHEMA),
        6,
    )
    actual = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)])
        for row in report_df.collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, *sliding_window_search(text, items, 6)) for doc_id, text in rows],
    )
    assert 30 < sum(bool(row[3]) for row in actual) < len(rows) - 10


@pytest.mark.parametrize(
    "slop, distances",
    [(0, {0: 0}), (1, {0: 0, 1: 1, 2: 1}), (2, {0: 0, 1: 1, 2: 1, 3: 2})],
)
def test_slop_allows_inserted_and_transposed_words(spark, slop, distances):
    texts = [
        "rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b x x c d",
        "rare b c",
        "b c d " * 3,
    ]
    index = PositionalIndex.build(make_documents_df(spark, enumerate(texts)))
    matches_df = index.search(
        create_literal_table(spark, [(7, "rare b c d")], ITEM_SCHEMA), slop=slop
    )
    actual_df = matches_df.join(index.rows(), "row").select("doc_id", "distance")
    assert_same_rows(actual_df, distances.items())


def test_drops_only_contaminated_rows_with_duplicate_ids(spark):
    clean_rows = [(1, "a b"), (1, "a b"), (1, "x x c"), (None, "fine"), (2, None)]
    docs_df = make_documents_df(
        spark, [*clean_rows, (1, "so A b c"), (None, "a, b, c!")]
    )
    result_df = drop_contaminated(
        docs_df, create_literal_table(spark, [(0, "a b c")], ITEM_SCHEMA)
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_repetitive_item_does_not_duplicate_matches(spark):
    index = PositionalIndex.build(make_documents_df(spark, [(1, "la " * 5000)]))
    matches_df = index.search(
        create_literal_table(spark, [(1, "la " * 5000)], ITEM_SCHEMA)
    )
    assert matches_df.count() == 4991


def test_handles_empty_documents_or_items(spark):
    items_df = create_literal_table(spark, [(0, "a")], ITEM_SCHEMA)
    assert find_contamination(make_documents_df(spark, []), items_df).collect() == []
    report_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), items_df.limit(0)
    )
    assert report_df.collect() == [(1, 2, [], [])]
