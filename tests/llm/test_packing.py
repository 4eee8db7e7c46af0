"""Tests for tokenization and sequence packing, checked against the tokenizer and a naive packer."""

import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.errors import InputError
from meterhouse.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from meterhouse.llm.tokenizing import supports_word_caching, tokenize_into_pieces
from meterhouse.sources.literals import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"a B É ÿ ß × µ İ Σ J ̌ ́ 's 'll ' . !! 7 ² 😀 字 </w> <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \n\t\x0b\x0c\r\x1c\x85  \x00",
]


def read_tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_best_two_fit_replaces_smallest_piece_with_a_pair():
    plan = list(best_two_fit({10: 1, 7: 1, 5: 2, 6: 2}, 20))
    assert plan == [(Counter({10: 1, 5: 2}), 1), (Counter({7: 1, 6: 2}), 1)]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 7), max_size=8))
def test_sequence_fill_matches_naive_packer(histogram):
    remaining = Counter(histogram)
    for pattern, repeats in best_two_fit(histogram, 30):
        greedy, skipped = [], []
        for length in sorted(remaining.elements(), reverse=True):
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        swap_totals = [
            sum(greedy[:-1]) + sum(pair)
            for pair in combinations(skipped, 2)
            if greedy[1:]
        ]
        assert sum(pattern.elements()) == max(
            n for n in [sum(greedy), *swap_totals] if n <= 30
        )
        remaining.subtract(list(pattern.elements()) * repeats)
        assert min(remaining.values()) >= 0
    assert remaining.total() == 0


def test_plan_size_does_not_grow_with_piece_count():
    histogram = {length: 10**9 + length**2 for length in range(1, 513)}
    plan = list(best_two_fit(histogram, 512))
    assert len(plan) < 3 * 512
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(repeats for _, repeats in plan) < 1.001 * total_tokens / 512


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer_output(spark, name, by_word):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 2000).title(),
        *map(chr, range(0x250)),
    ]
    assert supports_word_caching(read_tokenizer_file(name)) == by_word
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, piece_index, 4096 * piece_index, len(chunk), chunk.tobytes())
            )
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)),
        read_tokenizer_file(name),
        4096,
        end_id=1,
    )
    assert_same_rows(pieces_df, expected)


def test_pieces_round_trip_through_packed_sequences(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.choice([2, rng.randint(0, 50)]))) for n in range(400)
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, None), (None, None)])
    pieces_df = tokenize_into_pieces(
        docs_df, read_tokenizer_file("word_bpe_49k.json"), 64, end_id=1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset", "'extra' AS rank", "0 AS content"),
        64,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], pieces_df.collect())
    for piece in packed_rows:
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    assert max(map(len, sequences.values())) <= 4 * 64
    assert len(sequences) <= 1.02 * sum(piece.length for piece in packed_rows) / 64


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert pack_pieces(create_literal_table(spark, [], schema), 8).collect() == []
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(
            create_literal_table(spark, [(0, 0, 9), (1, 0, None), (2, 0, 8)], schema), 8
        )
