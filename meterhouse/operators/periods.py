"""Operators on half-open date intervals, from ``startdate`` (inclusive) to ``enddate`` (exclusive).

A null ``enddate`` marks an open-ended period.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    dense_rank,
    equal_null,
    explode,
    expr,
    lag,
    lead,
    lit,
    nullif,
    struct,
    unix_date,
    when,
    year,
)

from meterhouse.operators.joins import lookup_join

# Sentinel day number that replaces a null end date when comparing periods.
OPEN_END_DAY = 2**31 - 1
# A period is replicated to each time bucket it overlaps. Buckets span one year, or more if needed
# to stay within this limit.
MAX_TIME_BUCKETS = 16


def flatten_periods(
    periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Split each key's periods into non-overlapping intervals.

    Each day is assigned to the covering period with the latest start, with ties broken by the
    smallest ``value_col``. When that period ends, an earlier one that is still active resumes.
    """
    intervals = periods.select(
        *keys,
        value_col,
        unix_date("startdate").alias("opens"),
        coalesce(unix_date("enddate"), lit(OPEN_END_DAY)).alias("closes"),
    )
    # Keep only the longest period per start day and value, which bounds the rows per key.
    longest = (
        intervals.filter("opens < closes")
        .groupBy(*keys, value_col, "opens")
        .max("closes")
    )

    boundaries = longest.withColumn("day", explode(array("opens", "max(closes)")))
    day_window = Window.partitionBy(*keys).orderBy("day")
    changes = (
        _resolve_period_overlaps(boundaries, keys, value_col)
        .withColumn("stays", equal_null("winner", lag("winner").over(day_window)))
        .filter("NOT stays")
        .withColumn("next_day", lead("day").over(day_window))
    )
    return changes.filter("winner IS NOT NULL").select(
        *keys,
        col("winner")[value_col].alias(value_col),
        date_from_unix_date("day").alias("startdate"),
        date_from_unix_date(nullif("next_day", lit(OPEN_END_DAY))).alias("enddate"),
    )


def period_join(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "inner",
    *,
    days_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's period that contains ``date_col``. Periods must not overlap.

    The years present in the data are bucketed and added to the join key, so each row is compared
    with only a few of its key's periods. ``days_like`` is a table that is cheaper to scan than
    ``df`` and contains all its keys and dates.
    """
    dates_df = df if days_like is None else days_like
    years = sorted(
        row[0] for row in dates_df.select(year(date_col)).dropna().distinct().collect()
    ) or [0]
    buckets = [
        (batch[0], batch[-1])
        for batch in batched(years, math.ceil(len(years) / MAX_TIME_BUCKETS))
    ]
    bucket_structs = ", ".join(
        f"struct({first} AS _era, {last} AS _last)" for first, last in buckets
    )
    cases = " ".join(
        f"WHEN year({date_col}) <= {last} THEN {first}" for first, last in buckets
    )
    bucket_sql = f"CASE {cases} END AS _era"

    overlaps_bucket = (
        "year(startdate) <= _last AND (enddate IS NULL OR year(enddate) >= _era)"
    )
    return lookup_join(
        df.selectExpr("*", bucket_sql),
        periods.selectExpr("*", f"inline(array({bucket_structs}))")
        .filter(overlaps_bucket)
        .drop("_last"),
        [*keys, "_era"],
        how,
        where=expr(
            f"startdate <= {date_col} AND (enddate IS NULL OR enddate > {date_col})"
        ),
        keys_like=dates_df.selectExpr(*keys, bucket_sql),
    ).drop("_era")


def _resolve_period_overlaps(
    boundaries: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each boundary ``day``, find the period in effect from that day on (``winner``).

    A key's boundary days split time into numbered segments. As in a segment tree, each period is
    covered by the aligned blocks of 1, 2, 4, ... segments just inside its two ends, and each
    segment takes the highest-priority period among the blocks that contain it. This needs
    O(log n) rows per period instead of O(n).
    """
    period_window = Window.partitionBy(*keys, value_col, "opens")
    segment_index = dense_rank().over(Window.partitionBy(*keys).orderBy("day")) - 1
    spans = boundaries.withColumn("segment", segment_index).withColumns(
        {
            "low": F.min("segment").over(period_window),
            "high": F.max("segment").over(period_window),
            "segments": F.max("segment").over(Window.partitionBy(*keys)),
        }
    )
    levels = spans.withColumn(
        "level", expr("explode(sequence(0, length(bin(segments)) - 1))")
    )
    first_block = "-shiftright(-low, level)"
    last_block = "shiftright(high, level) - 1"
    blocks = levels.selectExpr(
        "*",
        f"stack(2, false, shiftright(segment, level), true, if(segment = low, {first_block}, {last_block}))"
        " AS (claims, run)",
    ).filter(f"NOT claims OR {first_block} <= {last_block}")
    priority = when(col("claims"), struct(-col("opens"), value_col))
    resolved = blocks.withColumn(
        "winner", F.min(priority).over(Window.partitionBy(*keys, "level", "run"))
    )
    return (
        resolved.filter("NOT claims")
        .groupBy(*keys, "day")
        .agg(F.min("winner").alias("winner"))
    )
