"""Detect license notices and SPDX tags in texts and score each text's permissiveness.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words. The value of an
``SPDX-License-Identifier`` tag is parsed and evaluated as an expression. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import zip_longest

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterhouse.llm.arrays import lengths_to_offsets
from meterhouse.llm.batches import map_text_batches
from meterhouse.llm.license_expressions import Expression
from meterhouse.llm.words import ALPHANUMERIC_MASK, Words

SPDX_TAG_PHRASE = "spdx license identifier"
# Maps common notice phrases (lowercase, without punctuation) to license labels.
NOTICE_LABELS = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Permissiveness of each license family, from 0 (no reuse) to 1 (unrestricted reuse).
PERMISSIVENESS_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "cc-by"], 0.9),
    **dict.fromkeys(["mpl", "epl", "lgpl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["gpl", "agpl"], 0.4),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.1),
    "all-rights-reserved": 0.0,
}
UNKNOWN_LICENSE, NO_LICENSE = 0.2, 0.5
UNREADABLE_TAG_LABEL = "unreadable-tag"
LICENSE_SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<word bigint, phrase string, label string>>, "
    "labels array<string>, expression string, score double"
)


def scan_licenses(
    text: Column | str,
    notice_labels: Mapping[str, str] = NOTICE_LABELS,
    freedom: Mapping[str, float] = PERMISSIVENESS_SCORES,
) -> Column:
    """Return a struct column with the license information found in ``text``.

    - ``n_words``: the number of alphanumeric words. Matching ignores case and separators.
    - ``notices``: every match of a ``notice_labels`` phrase, with its 0-based start word index.
    - ``labels``: the sorted, distinct licenses and exceptions named by notices and tags.
    - ``expression``: all notices and tags joined by AND. If several phrases start at the same word,
      the longest is used. Phrases inside a tag's expression are ignored. A malformed tag is
      reported as ``unreadable-tag``.
    - ``score``: the expression's permissiveness based on ``freedom``. Unknown licenses score 0.2.

    Texts with no notices or tags, including empty and null ones, get a null expression and a score
    of 0.5.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(LICENSE_SCAN_SCHEMA))
    automaton = ahocorasick.Automaton()
    for phrase in (*notice_labels, SPDX_TAG_PHRASE):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    def scan(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_MASK)
        rows = [(count, [], [], None, NO_LICENSE) for count in words.counts.tolist()]
        for text_index, matches in _find_phrases(automaton, words).items():
            notices = sorted(
                (pos, phrase, notice_labels[phrase])
                for pos, phrase in matches
                if phrase != SPDX_TAG_PHRASE
            )
            tags, covered_positions = _parse_spdx_tags(
                words,
                text_index,
                [pos for pos, phrase in matches if phrase == SPDX_TAG_PHRASE],
            )
            longest_match_labels = {
                pos: label for pos, _, label in notices if pos not in covered_positions
            }
            clauses = dict.fromkeys(
                [*map(Expression.of, longest_match_labels.values()), *tags]
            )
            labels = {label for _, _, label in notices}.union(
                *(clause.labels for clause in clauses)
            )
            expression = " AND ".join(
                clause.text(within_and=len(clauses) > 1) for clause in clauses
            )
            score = min(
                clause.freedom(partial(_get_permissiveness, freedom))
                for clause in clauses
            )
            rows[text_index] = (
                rows[text_index][0],
                notices,
                sorted(labels),
                expression,
                score,
            )
        return pa.array(rows, arrow_type)

    return map_text_batches(scan, LICENSE_SCAN_SCHEMA, text)


def _find_phrases(automaton: ahocorasick.Automaton, words: Words) -> dict[int, list]:
    """Map the index of each text with matches to its (start word index, phrase) pairs."""
    # Normalize to one space after each word. Decoding as Latin-1 maps each byte to one character.
    word_ends = words.starts + words.lengths
    keep_mask = ALPHANUMERIC_MASK[words.data]
    normalized = words.data.copy()
    keep_mask[word_ends], normalized[word_ends] = True, ord(" ")
    space_offsets = lengths_to_offsets(words.lengths + 1)

    matches = defaultdict(list)
    for end, phrase in automaton.iter(
        " " + normalized[keep_mask].tobytes().decode("latin-1")
    ):
        end_word = np.searchsorted(space_offsets, end)
        start_word = end_word - phrase.count(" ") - 1
        text_index = np.searchsorted(words.edges, start_word, side="right") - 1
        if end_word <= words.edges[text_index + 1]:
            matches[int(text_index)].append(
                (int(start_word - words.edges[text_index]), phrase)
            )
    return matches


def _parse_spdx_tags(
    words: Words, text_index: int, tag_positions: list[int]
) -> tuple[list[Expression], set[int]]:
    """Return the expression of each SPDX tag and the word positions that the tags cover.

    An expression never extends past the end of its line or the start of the next tag.
    """
    expressions = []
    covered_positions = set()
    word_offset = words.edges[text_index]
    for tag_pos, next_tag_pos in zip_longest(tag_positions, tag_positions[1:]):
        last_word = word_offset + tag_pos + SPDX_TAG_PHRASE.count(" ")
        start = words.starts[last_word] + words.lengths[last_word]
        end = (
            words.starts[word_offset + next_tag_pos]
            if next_tag_pos
            else words.origins[text_index + 1]
        )
        line = words.data[start:end].tobytes().partition(b"\n")[0]
        value = line.lstrip(b":= \t\"'")
        expressions.append(_read(value.decode("latin-1")))
        expression_end = start + len(line) - len(value) + expressions[-1].end
        covered_positions.update(
            range(tag_pos, np.searchsorted(words.starts, expression_end) - word_offset)
        )
    return expressions, covered_positions


def _read(line: str) -> Expression:
    try:
        return Expression.parse(line, _identifier_to_label)
    except ValueError:
        return Expression.of(UNREADABLE_TAG_LABEL)


def _identifier_to_label(identifier: str) -> str:
    """Normalize an SPDX identifier to the label used for notices of the same license."""
    label = re.sub(r"(?<=[0-9])(\.0)?(\+|-only|-or-later)?$", "", identifier)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc") else label


def _get_permissiveness(freedom: Mapping[str, float], label: str) -> float:
    """Look up a label's score by longest-prefix match on the license family."""
    families = [family for family in freedom if f"{label}-".startswith(f"{family}-")]
    return freedom[max(families, key=len)] if families else UNKNOWN_LICENSE
