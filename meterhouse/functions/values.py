"""Strict parsers and predicates for numbers, flags and coded labels.

The parsers return null for invalid input. They are stricter than a cast, which would also accept
``' 12'``, ``'12d'`` or ``'Infinity'``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def read_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def read_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate that matches non-null, non-empty strings."""
    return as_column(text) != ""


def is_finite(number: Column | str) -> Column:
    """Return a filter predicate that excludes null, NaN and infinite values."""
    return F.abs(number) < float("inf")


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def restrict_to_domain(value: Column | str, domain: Sequence) -> Column:
    """Replace values outside ``domain`` with null."""
    value = as_column(value)
    return when(value.isin(*domain), value)


def map_labels(label: Column | str, mapping: Mapping) -> Column:
    """Look up labels in ``mapping`` by exact match. Unmapped labels become null."""
    label = as_column(label)
    cases = [when(label == key, lit(value)) for key, value in mapping.items()]
    return coalesce(*cases, lit(None))


def replace_values(value: Column | str, replacements: Mapping) -> Column:
    """Replace values by exact match, leaving unmapped values unchanged."""
    return coalesce(map_labels(value, replacements), as_column(value))


def category_rank(value: Column | str, categories: Sequence) -> Column:
    """Return a sort key that follows the order of ``categories``, or null for unknown values."""
    return map_labels(
        value, {category: rank for rank, category in enumerate(categories)}
    )
