"""Detect and salt hot keys, which have too many rows for a single task.

Hot keys are detected from a sample. The sample only affects how rows are partitioned, so a false
positive or a missed key costs time but never changes the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from meterhouse.operators.columns import quoted
from meterhouse.sources.literals import create_literal_table

# Target sample size in on-disk bytes, and the lower bound on the sampling fraction.
SAMPLE_BYTES = 256 << 10
MIN_SAMPLE_FRACTION = 0.001
# A key is hot if it would fill more than this fraction of an average shuffle partition.
PIECE_SHARE = 0.5
# Sampled counts up to this value may be noise and never mark a key as hot.
MIN_SAMPLE_COUNT = 20
PIECE, ROWS = "_piece", "_rows"
# Approximate ratio of in-memory to on-disk size for rows that a task sorts and groups.
EXPANSION_FACTOR = 32


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for join planning, based on file sizes and ignoring filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``, skipping those of unknown size."""
    default_size = df.sparkSession._jconf.defaultSizeInBytes()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)


def estimate_num_partitions(
    spark: SparkSession, size_bytes: int, expansion_factor: int = EXPANSION_FACTOR
) -> int:
    """Estimate the partition count for ``size_bytes`` on disk, at one file split of memory each."""
    return math.ceil(
        size_bytes * expansion_factor / spark._jconf.filesMaxPartitionBytes()
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[Column | str], size_bytes: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the on-disk ``size_bytes``.

    Adaptive execution coalesces small partitions, but never splits those of a window or aggregate.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, size_bytes)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of the columns ``on``, as a mapping from key hash to number of salt buckets.

    Keys are cast to ``types`` before hashing, so equal values of different types hash the same.
    """

    on: Sequence[str]
    types: Sequence[str] = ()
    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls, df: DataFrame, on: Sequence[str], other: DataFrame | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``. ``other`` is the table it will be joined to, if any.

        If ``df`` already has per-key counts in the ``ROWS`` column, it is read in full instead.
        """
        keys = df.select(*on)
        coerced_keys = keys if other is None else keys.union(other.select(*on))
        types = [dtype for _, dtype in coerced_keys.dtypes]
        if ROWS not in df.columns:
            fraction = min(
                1.0,
                max(
                    MIN_SAMPLE_FRACTION,
                    SAMPLE_BYTES / max(estimate_plan_bytes(keys), 1),
                ),
            )
            df = keys.sample(fraction, seed=0).withColumn(ROWS, lit(1))
        hashes = df.selectExpr(f"{cls(on, types)._hash} AS key", ROWS)
        counts = (
            hashes.rollup("key").agg(F.sum(ROWS).alias(ROWS)).orderBy(desc(ROWS), "key")
        )

        # At most num_partitions / PIECE_SHARE keys can be hot; the extra row is the rollup total.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        top_counts = dict(counts.take(math.ceil(num_partitions / PIECE_SHARE) + 1))
        threshold = max(
            MIN_SAMPLE_COUNT, top_counts.pop(None, 0) * PIECE_SHARE / num_partitions
        )
        salt_counts = {
            key: math.ceil(count / threshold)
            for key, count in top_counts.items()
            if count > threshold
        }
        return cls(on, types, salt_counts)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(f"{self._hash} IN ({self._hot_hashes})")

    @property
    def salted_key(self) -> list[str]:
        """The join key between rows salted by ``cut`` and a lookup replicated by ``repeated``."""
        return [*self.on, PIECE] if self else list(self.on)

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row to one of its key's salt buckets.

        The salt is derived from the input partition id. This spreads even identical rows, and a
        retried task assigns the same salts as before.
        """
        return (
            df.withColumn(PIECE, spark_partition_id() % self._pieces()) if self else df
        )

    def repeated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot-key row to all of its key's salt buckets."""
        if not self:
            return lookup
        return lookup.withColumn(PIECE, explode(sequence(lit(0), self._pieces() - 1)))

    def _pieces(self) -> Column:
        salt_counts = ", ".join(map(str, self.pieces_by_hash.values()))
        salt_count_sql = f"map_from_arrays(array({self._hot_hashes}), array({salt_counts}))[{self._hash}]"
        return when(self.is_hot(), expr(salt_count_sql)).otherwise(1)

    @property
    def _hash(self) -> str:
        keys = (
            f"cast({quoted(name)} AS {dtype})"
            for name, dtype in zip(self.on, self.types)
        )
        return f"xxhash64({', '.join(keys)})"

    @property
    def _hot_hashes(self) -> str:
        return ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)


def find_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[Column | str]]
) -> list[DataFrame]:
    """Find the hot values of several keys from one sample. All key columns must share a type.

    Returns one table per key, often empty, with its hot values and their counts in ``ROWS``. It
    can replace ``df`` in hot key detection for that key, which avoids another scan.
    """
    spark = df.sparkSession
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(estimate_plan_bytes(df), 1))
    )
    # The extra empty key counts all sampled rows, so the largest count is the sample size.
    exploded_keys = posexplode(array(*(array(*key) for key in [*keys, []]))).alias(
        "key", "value"
    )
    counts = (
        df.sample(fraction, seed=0)
        .select(exploded_keys)
        .groupBy("key", "value")
        .count()
    )
    max_hot_keys = int(spark.conf.get("spark.sql.shuffle.partitions")) / PIECE_SHARE
    top_counts = counts.orderBy(desc("count")).take(
        len(keys) * math.ceil(max_hot_keys) + 1
    )
    threshold = max(
        MIN_SAMPLE_COUNT, top_counts[0]["count"] / max_hot_keys if top_counts else 0
    )

    def build_hot_key_table(key_index: int, key: Sequence[Column | str]) -> DataFrame:
        hot_rows = [
            (*value, count)
            for index, value, count in top_counts
            if index == key_index and count > threshold
        ]
        return create_literal_table(
            spark, hot_rows, f"{df.select(*key).schema.toDDL()}, {ROWS} bigint"
        )

    return [build_hot_key_table(key_index, key) for key_index, key in enumerate(keys)]


def preaggregate_hot_keys(
    df: DataFrame, hot_keys: HotKeys, preaggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate hot-key rows so that a subsequent window over the keys is not skewed.

    ``preaggregate`` must bound the rows per group without changing the window's result. The
    other groups, usually all of them, skip its shuffle.
    """
    return apply_by_key_skew(df, hot_keys, lambda regular_df: regular_df, preaggregate)


def apply_by_key_skew(
    df: DataFrame,
    hot_keys: HotKeys,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply equivalent transforms to regular and hot keys separately, and union the results.

    ``transform_regular`` may process each key in one task, which often needs only one shuffle.
    ``transform_hot`` is applied to the hot keys, if any, and must spread each across tasks.
    """
    if not hot_keys:
        return transform_regular(df)
    return transform_regular(df.filter(~hot_keys.is_hot())).unionByName(
        transform_hot(df.filter(hot_keys.is_hot()))
    )
