"""Strict column operations that raise an error where Spark would silently do nothing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)

from meterhouse.errors import MissingColumnsError, MalformedValueError


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and Greek letters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the table"
) -> DataFrame:
    """Return ``df``, raising an error if any of ``names`` is missing (case-sensitive)."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise MissingColumnsError(f"{source} lacks {', '.join(missing_cols)}")
    return df


def rename_strict(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising an error if any is missing. Other columns are unchanged."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def drop_strict(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising an error if any is missing."""
    return require_columns(df, names).drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, preserving nulls. A malformed value fails the job."""
    current_types = dict(require_columns(df, types).dtypes)
    casts = {
        name: _checked_cast(name, dtype)
        for name, dtype in types.items()
        if current_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def conform_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, in order, filling missing ones with nulls."""
    present_types = {name: dtype for name, dtype in types.items() if name in df.columns}
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in present_types
    }
    return (
        cast_columns(df, present_types)
        .withColumns(null_cols)
        .select(*map(quoted, types))
    )


def patch_cells(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Overwrite the named columns in the rows that match ``condition``."""
    require_columns(df, updates)
    return df.withColumns(
        {
            name: when(condition, new_value).otherwise(col(quoted(name)))
            for name, new_value in updates.items()
        }
    )


def require_parseable(df: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """Return ``df``, raising an error if a column's parser returns null for a non-null value.

    Validation runs eagerly over all rows, so a strict job fails before it writes any output.
    """
    error_messages = []
    for name, parsed_value in parsers.items():
        raw_value = col(quoted(name))
        error_message = concat(lit(f"cannot read {name} '"), raw_value, lit("'"))
        error_messages.append(when(parsed_value.isNull(), error_message))
    if error_messages and (
        first_error := df.select(coalesce(*error_messages).alias("it")).dropna().first()
    ):
        raise MalformedValueError(first_error.it)
    return df


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can reference without recomputing it.

    Catalyst inlines a projected expression into every filter predicate that references it, but it
    cannot inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def _checked_cast(name: str, dtype: str) -> Column:
    value = col(quoted(name))
    error_message = concat(
        lit(f"cannot cast {name} to {dtype}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(dtype), when(value.isNotNull(), raise_error(error_message))
    )
