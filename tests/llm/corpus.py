"""Test corpus helpers. All texts are synthetic, generated from random syllables."""

import random
import re
import string

from meterhouse.sources.literals import create_literal_table

SYLLABLES = "ka lo mi ré su ta vo ne pi dö ra ge".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "İß ǅ   😀 \x00 K",
    "a" * 70_000,
    "word " * 300_000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score node text_hash count kept _word _bits offset length shard term".split()
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Return a text of `num_words` random words."""
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def plain_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Lowercase ASCII letters, then extract the words that match `pattern`."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    df = create_literal_table(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
