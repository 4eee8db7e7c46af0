"""Test vectorized tokenization against regular expressions, plus slicing and Bloom filtering."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.arrays import iter_slices
from meterhouse.llm.joins import split_by_bloom_filter
from meterhouse.llm.words import ALPHANUMERIC_MASK, NON_WHITESPACE_MASK, Words
from tests.llm.corpus import plain_words

TEXTS = st.lists(
    st.none() | st.text("aA9é😀 \n\x0b\x00._", max_size=40), min_size=2, max_size=6
)


@given(TEXTS)
def test_word_counts_and_hashes_match_regex_tokenization(texts):
    for byte_mask, pattern_args in [
        (ALPHANUMERIC_MASK, ()),
        (NON_WHITESPACE_MASK, (r"[^\x20\x09-\x0D]+",)),
    ]:
        words = Words.of(pa.array(texts, pa.string())[1:], byte_mask)
        expected = [plain_words(text, *pattern_args) for text in texts[1:]]
        assert words.counts.tolist() == list(map(len, expected))
        tokens = sum(expected, [])
        hashes = words.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(TEXTS, st.integers(1, 50))
def test_slices_contain_each_text_exactly_once(texts, size):
    slices = list(iter_slices(pa.array(texts, pa.string()), size))
    assert all(map(len, slices)) and pa.concat_arrays(slices).to_pylist() == texts


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 7) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key % 100 = 0 OR key IS NULL"), ["key"]
    )
    candidate_keys = {row.key for row in candidates_df.collect()}
    assert {None, *range(0, 20_000, 100)} <= candidate_keys and len(
        candidate_keys
    ) < 210
    assert unmatched_df.count() == 20_000 - len(candidate_keys)
