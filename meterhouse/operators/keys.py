"""Build dimensions and map natural keys to surrogate keys. Null is treated as a regular key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
    zeroifnull,
)

from meterhouse.operators.joins import lookup_join, null_safe_join
from meterhouse.operators.ordering import with_dense_ids, nulls_last
from meterhouse.operators.placement import placement_column_name
from meterhouse.operators.unions import union_keys
from meterhouse.scratch import checkpoint


def assign_surrogate_keys(
    members: DataFrame, order: Sequence[Column], id_column: str
) -> DataFrame:
    """Assign dense ids to an aggregated result, such as the distinct keys of a large table.

    The input is checkpointed because a global sort would evaluate it twice. Adaptive execution
    coalesces a small result into one partition, which is then numbered without a shuffle.
    """
    members = checkpoint(members)
    if members.rdd.getNumPartitions() > 1:
        return with_dense_ids(members, order, id_column)
    surrogate_key = monotonically_increasing_id().alias(id_column)
    return members.sortWithinPartitions(*order).select(surrogate_key, "*")


def build_key_dimension(
    tables: Sequence[DataFrame], key: str, id_column: str
) -> DataFrame:
    """Assign ids from 0 to the distinct ``key`` values of all tables, ascending with null last."""
    return assign_surrogate_keys(union_keys(tables, key), nulls_last(key), id_column)


def build_new_members(
    dimension: DataFrame,
    df: DataFrame,
    key: str,
    build_dimension: Callable[[DataFrame], DataFrame],
    next_id: int | None = None,
) -> DataFrame:
    """Build members for the keys in ``df`` missing from ``dimension``, with ids after its maximum.

    ``build_dimension`` builds a dimension from a table of keys, with the id as its first column. If
    ``next_id`` is given, ``dimension`` only needs to contain the members that ``df`` references.
    """
    id_column = dimension.columns[0]
    if next_id is None:
        next_id = dimension.agg(zeroifnull(F.max(id_column) + 1)).first()[0]
    new_keys = null_safe_join(
        df.select(key).distinct(), dimension.select(key), [key], "anti"
    )
    return build_dimension(new_keys).withColumn(id_column, col(id_column) + next_id)


def build_observed_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join the distinct keys of ``df`` to ``lookup``, with one row per matching lookup row.

    Unreferenced lookup rows are dropped. Keys missing from the lookup get null attributes.
    """
    return null_safe_join(df.select(key).distinct(), lookup, [key], "left")


def encode_key(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    id_column: str,
    how: str = "inner",
    *,
    role: str = "",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace the natural ``key`` with its surrogate key, producing one row per matching id.

    Unmatched rows are dropped, or get a null id if ``how`` is ``left``. With a ``role`` prefix
    such as ``next_``, the column ``next_<key>`` becomes ``next_<id_column>``.
    """
    placement_cols = {placement_column_name([role + key])}.intersection(
        dimension.columns, df.columns
    )
    id_lookup = dimension.select(
        *(col(name).alias(role + name) for name in (key, id_column)), *placement_cols
    )
    return lookup_join(df, id_lookup, [role + key], how, keys_like=keys_like).drop(
        role + key
    )


def require_ids(
    df: DataFrame, *id_columns: str, unless: Column | None = None
) -> DataFrame:
    """Fail the job on any null id, except in rows exempted by the ``unless`` condition."""

    def require_non_null(name: str) -> Column:
        error = raise_error(lit(f"a key has no {name}: its dimension is out of date"))
        return coalesce(name, error if unless is None else when(~unless, error))

    return df.withColumns({name: require_non_null(name) for name in id_columns})


def decode_key(
    df: DataFrame,
    dimension: DataFrame,
    id_column: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace a surrogate key with the other columns of its dimension."""
    return lookup_join(df, dimension, [id_column], "left", keys_like=keys_like).drop(
        id_column
    )


def find_duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    duplicate_keys = (
        df.groupBy(*key).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    return lookup_join(df, duplicate_keys.select(*key), key, "semi")
