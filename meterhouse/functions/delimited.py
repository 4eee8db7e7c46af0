"""Split and join the fields of a pipe-delimited line."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# The quantifiers are possessive, so a field of any length is matched without backtracking.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
TERMINATED_FIELD_PATTERN = rf"({QUOTED_FIELD_PATTERN}|[^|]*+)\|"


def split_line(line: Column) -> Column:
    """Split a line into raw fields. Quoted fields may contain pipes and doubled quotes."""
    raw_fields = regexp_extract_all(
        concat(line, lit("|")), lit(TERMINATED_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), raw_fields).otherwise(split(line, r"\|"))


def unquote(field: Column) -> Column:
    """Unquote a field without trimming it. Quotes that don't enclose the whole field are literal."""
    unquoted = replace(regexp_extract(field, '(?s)"(.*)"', 1), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields.

    Spark evaluates ``transform`` without codegen. For large inputs, call ``unquote`` on each
    required field instead.
    """
    return transform(split_line(line), unquote)


def join_fields(values: Iterable[Column]) -> Column:
    """Join values into one delimited line, quoting where needed. Null becomes an empty field."""
    return concat_ws("|", *(_quote(value.cast("string")) for value in values))


def _quote(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quoting = text.contains("|") | text.contains('"')
    return when(needs_quoting, quoted).otherwise(coalesce(text, lit("")))
