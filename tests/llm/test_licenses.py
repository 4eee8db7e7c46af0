"""Tests for license notice detection and SPDX expression parsing. All notices are synthetic."""

import random

import pytest

from meterhouse.llm.license_expressions import Expression
from meterhouse.llm.licenses import NOTICE_LABELS, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, plain_words


def run_license_scan(spark, texts):
    docs_df = (
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    return [row[0] for row in docs_df.select(scan_licenses("text")).collect()]


@pytest.mark.parametrize(
    "line, postfix",
    [
        ("A OR B AND C WITH D", "a b c d with and or"),
        ("(A or B) and C */ trailing words", "a b or c and"),
        ("GPL-2.0+ AND b AND c.", "gpl-2.0+ b and c and"),
        ("(" * 5000 + "a" + ")" * 5001, "a"),
    ],
    ids=["precedence", "brackets", "left to right", "deep"],
)
def test_parse_respects_operator_precedence_and_associativity(line, postfix):
    assert Expression.parse(line).postfix == tuple(postfix.split())


@pytest.mark.parametrize("line", ["", "a or", "(a", "and b", "a and ()"])
def test_parse_rejects_incomplete_expression(line):
    with pytest.raises(ValueError):
        Expression.parse(line)


def test_finds_all_occurrences_of_notice_phrases(spark):
    rng = random.Random(0)
    fragments = "CC,by,NC,cc-BY,sa,écc,under the,MIT,license,MIT License,é".split(",")
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", ",\n", "_", ""])
            for _ in range(30)
        )
        for _ in range(200)
    ]
    texts += ["ends with cc by", "nc begins the next", *EDGE_CASE_TEXTS]
    results = run_license_scan(spark, texts)
    for words, result in zip(map(plain_words, texts), results, strict=True):
        expected_notices = [
            (start, phrase, label)
            for phrase, label in NOTICE_LABELS.items()
            if phrase in " ".join(words)
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert (result.n_words, result.notices) == (
            len(words),
            sorted(expected_notices),
        )
        assert result.labels == sorted({label for _, _, label in expected_notices})
    assert sum(len(result.notices) for result in results) > 50


def test_combines_tags_and_notices_into_one_expression_and_score(spark):
    tag = "// SPDX-License-Identifier:"
    cases = {
        f"{tag} MIT OR GPL-3.0-only\nAND no more": ("mit OR gpl-3", 0.9),
        f"{tag} (MIT OR CC0-1.0) AND LGPL-2.1+": ("(mit OR cc0) AND lgpl-2.1", 0.6),
        f"{tag} GPL-2.0 WITH Classpath-exception-2.0": (
            "gpl-2 WITH classpath-exception-2",
            0.55,
        ),
        f"{tag} MIT OR ISC {tag} Own-Terms": ("(mit OR isc) AND own-terms", 0.2),
        f"{tag} {'GPL-2.0 OR ' * 100_000}ISC": ("gpl-2 OR " * 100_000 + "isc", 0.9),
        f"{tag} MIT OR CC-BY-NC-4.0": ("mit OR cc-by-nc", 0.9),
        f"é {tag} MIT. The pictures are CC BY-NC.": ("cc-by-nc AND mit", 0.1),
        f"{tag} (MIT OR": ("unreadable-tag", 0.2),
        "Under the MIT license; pictures CC BY-NC-SA 4.0": ("mit AND cc-by-nc-sa", 0.1),
        "All rights reserved. " * 3: ("all-rights-reserved", 0.0),
        None: (None, 0.5),
    }
    actual = [
        (result.expression, round(result.score, 9))
        for result in run_license_scan(spark, cases)
    ]
    assert actual == list(cases.values())
    assert run_license_scan(spark, []) == []
