"""Distributed row numbering, running totals and lead values over a global sort order.

An unpartitioned window, or one over a very large group, would send all its rows through a single
task. These operators range-partition the data instead, compute within each partition and propagate
one small summary per partition across the boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from meterhouse.functions.values import as_column, category_rank
from meterhouse.operators.joins import null_safe_join
from meterhouse.operators.skew import HotKeys, apply_by_key_skew
from meterhouse.scratch import checkpoint

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_BITS = 33
POSITIONS_PER_BLOCK = 1 << 16


def nulls_last(*keys: Column | str) -> list[Column]:
    """Return an ascending sort expression for each key, with nulls last."""
    return [as_column(key).asc_nulls_last() for key in keys]


def nulls_first(*keys: Column | str) -> list[Column]:
    """Return an ascending sort expression for each key, with nulls first."""
    return [as_column(key).asc_nulls_first() for key in keys]


def category_order(key: Column | str, categories: Sequence) -> list[Column]:
    """Return a sort order that follows ``categories``, with nulls and unlisted values last."""
    return nulls_last(category_rank(key, categories))


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition so that equal rows spread across tasks."""
    return (
        df.withColumn("_tie", spark_partition_id()).orderBy(*order, "_tie").drop("_tie")
    )


def with_dense_ids(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend a column of consecutive ids, starting at 0, in the given order.

    Only one row count per partition is collected to the driver.
    """
    sorted_df = _sort_with_positions(df, order)
    num_partitions = sorted_df.rdd.getNumPartitions()
    row_counts = (
        dict(sorted_df.groupBy("_range").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions)), initial=0
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    row_id = expr(f"{offset_sql} + _slot % {1 << ROW_BITS}L")
    return sorted_df.select(row_id.alias(name), "*").drop("_range", "_slot")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``W_so_far`` and ``W_total`` for each weight column W, within groups of any size.

    ``W_so_far`` is the group's cumulative sum in the given order, including the current row.
    """
    sorted_df = _sort_with_positions(df, [*group_cols, *order])
    partition_cols = [*group_cols, "_range"]

    # This window has one row per range partition. The literal keeps it valid with no group columns.
    group_window = Window.partitionBy(lit(0), *group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_df.groupBy(*partition_cols)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *partition_cols,
            *(
                zeroifnull(F.sum(w).over(preceding_window)).alias(f"{w}_so_far")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
    )

    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{w}_so_far": col(f"{w}_so_far") + F.sum(w).over(local_window)
        for w in weight_cols
    }
    return (
        null_safe_join(sorted_df, offsets, partition_cols)
        .withColumns(running_totals)
        .drop("_range", "_slot")
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size`` and exact ``median`` without moving the group into one task."""
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative = with_running_totals(
        histogram, group_cols, nulls_last(value_col), ["count"]
    )
    twice_running_count = 2 * col("count_so_far")
    size = col("count_total")
    lower = F.min(when(twice_running_count >= size, col(value_col)))
    upper = F.min(when(twice_running_count > size, col(value_col)))
    return cumulative.groupBy(*group_cols).agg(
        F.max(size).alias("size"), (lower / 2 + upper / 2).alias("median")
    )


def renumber_positions(
    df: DataFrame, group_cols: Sequence[str], position_col: str, name: str
) -> DataFrame:
    """Number each group's rows from 0 by ``position_col``, an integer unique within the group."""
    with_blocks = df.withColumn(
        "_block", expr(f"{position_col} div {POSITIONS_PER_BLOCK}")
    )
    block_cols = [*group_cols, "_block"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets = (
        with_blocks.groupBy(*block_cols)
        .count()
        .select(*block_cols, (running_count - col("count")).alias(name))
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*block_cols).orderBy(position_col)) - 1
    )
    numbered = null_safe_join(with_blocks, offsets, block_cols).withColumn(
        name, col(name) + index_in_block
    )
    return numbered.drop("_block")


def with_lead_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    lead_cols: Mapping[str, str],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add values from the next row within groups of any size, or null in a group's last row.

    ``lead_cols`` maps each new column to its source column. Hot groups, detected in ``keys_like``
    if given or else in ``df``, are range-partitioned; all others use a plain window.
    """
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, group_cols)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    leads = {name: lead(source).over(window) for name, source in lead_cols.items()}
    return apply_by_key_skew(
        df,
        hot_keys,
        lambda regular_df: regular_df.withColumns(leads),
        lambda hot_df: _lead_across_partitions(hot_df, group_cols, order, lead_cols),
    )


def _lead_across_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    lead_cols: Mapping[str, str],
) -> DataFrame:
    sorted_df = _sort_with_positions(df, [*group_cols, *order])
    group_key = struct(*group_cols)
    payload = struct(
        group_key.alias("_group"),
        *(col(source).alias(n) for n, source in lead_cols.items()),
    )

    # This window has one row per range partition.
    range_window = Window.partitionBy(lit(0)).orderBy("_range")
    first_rows = sorted_df.filter(col("_slot") % (1 << ROW_BITS) == 0)
    next_first_rows = first_rows.select(
        "_range", lead(payload).over(range_window).alias("_next_head")
    )

    local_lead = lead(payload).over(Window.partitionBy("_range").orderBy("_slot"))
    with_next = sorted_df.join(next_first_rows, "_range").withColumn(
        "_next", coalesce(local_lead, "_next_head")
    )
    same_group = col("_next._group") == group_key
    leads = [when(same_group, col("_next")[name]).alias(name) for name in lead_cols]
    return with_next.select(*df.columns, *leads)


def _sort_with_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows and add their partition index ``_range`` and an increasing row id ``_slot``.

    The result is checkpointed because range boundaries are sampled: a re-evaluation, or a stage
    retry after a lost task, could partition the rows differently.
    """
    sorted_df = sort_rows(df, order).withColumn("_slot", monotonically_increasing_id())
    return checkpoint(sorted_df).selectExpr(
        "*", f"int(shiftright(_slot, {ROW_BITS})) AS _range"
    )
