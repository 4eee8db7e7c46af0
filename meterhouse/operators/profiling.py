"""Data profiling: column statistics and heavy hitters."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, stack

from meterhouse.functions.values import sql_string_literal
from meterhouse.operators.columns import quoted
from meterhouse.operators.unions import union_all

HASH_BUCKETS = 1 << 12


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type and exact row, non-null and empty-string counts, in one pass."""
    column_stats = []
    for name, dtype in df.dtypes:
        empty_count_sql = (
            f"count_if({quoted(name)} = '')" if dtype == "string" else "0L"
        )
        column_stats.append(
            f"struct({sql_string_literal(name)} AS column_name, {sql_string_literal(dtype)} AS column_type,"
            f" count(1) AS row_count, count({quoted(name)}) AS non_null_count,"
            f" {empty_count_sql} AS empty_count)"
        )
    return df.selectExpr(f"array({', '.join(column_stats)}) AS lines").selectExpr(
        "inline(lines)"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile several tables, identifying each in a ``table_name`` column."""
    return union_all(
        profile_table(df).selectExpr(f"{sql_string_literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``min_share`` of the rows, with exact counts.

    The first pass counts a fixed number of hash buckets. A heavy hitter's bucket must also reach
    the threshold, and at most ``1 / min_share`` buckets per column can, so the second pass counts
    only the values in those buckets. This avoids shuffling the long tail of rare values.
    """

    def build_stack_args(index: int, name: str) -> tuple[Column, Column, Column]:
        value = col(quoted(name))
        bucket = pmod(F.hash(value), lit(HASH_BUCKETS)) + index * HASH_BUCKETS
        return lit(name), value.cast("string"), bucket

    stack_args = [
        arg
        for index, name in enumerate(columns)
        for arg in build_stack_args(index, name)
    ]
    unpivoted = df.select(
        stack(lit(len(columns)), *stack_args).alias(
            "column_name", "key_value", "bucket"
        )
    )
    bucket_counts = dict(unpivoted.groupBy("bucket").count().collect())
    min_count = math.ceil(
        Fraction(str(min_share)) * sum(bucket_counts.values()) / len(columns)
    )
    heavy_buckets = [
        bucket for bucket, count in bucket_counts.items() if count >= min_count
    ]
    return (
        unpivoted.filter(
            col("bucket").isin(heavy_buckets) & col("key_value").isNotNull()
        )
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(col("row_count") >= min_count)
    )
