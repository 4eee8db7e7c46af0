"""Null-safe joins and skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from meterhouse.operators.columns import quoted
from meterhouse.operators.placement import placement_column_name
from meterhouse.operators.skew import PIECE, HotKeys, estimate_plan_bytes
from meterhouse.scratch import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_plan_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_with_stats(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless it is already broadcastable.

    Spark would otherwise estimate it to be as large as its input.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping the left side's join keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; ``where`` is an extra join condition.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    keys_match = expr(
        " AND ".join(f"{quoted(name)} <=> {quoted(right_aliases[name])}" for name in on)
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    The lookup is broadcast if it is within the broadcast threshold; otherwise hot keys are salted.
    ``keys_like`` is a table with the same key distribution that is cheaper to sample than ``df``.
    Tables co-partitioned by ``on`` are joined without a shuffle; they must share a ``Placement``.
    """
    if (
        (placement_col := placement_column_name(on)) in df.columns
        and placement_col in lookup.columns
        and where is None
    ):
        return df.join(lookup.drop(*on).hint("merge"), placement_col, how)
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), on, how, where)
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, on, lookup)
    joined = null_safe_join(
        hot_keys.cut(df), hot_keys.repeated(lookup), hot_keys.salted_key, how, where
    )
    return joined.drop(PIECE)
