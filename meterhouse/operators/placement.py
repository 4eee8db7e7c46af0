"""Co-partition tables by a string key, so that all joins and aggregations on it share one shuffle.

The key is packed into a compact binary *placement column*. Equal values land in the same partition
of every table, so Spark can join and group by that column without another shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.functions.packed import pack_string_key, unpack_string_key
from meterhouse.operators.skew import (
    PIECE,
    HotKeys,
    estimate_scan_bytes,
    estimate_num_partitions,
)
from meterhouse.operators.unions import union_all

# Approximate ratio of in-memory to on-disk size when sorting rows by a packed key.
PACKED_EXPANSION_FACTOR = 8


def placement_column_name(on: Sequence[str]) -> str:
    """Return the name of the placement column for the key columns ``on``."""
    return "_".join(["_place", *on])


@dataclass(frozen=True)
class Placement:
    """A scheme for hash-partitioning a key into ``tasks`` partitions, with hot keys salted."""

    hot: HotKeys
    tasks: int

    @classmethod
    def of(cls, tables: Collection[DataFrame], on: Sequence[str]) -> "Placement":
        """Create a placement for the given tables, scaling the partition count with their size."""
        keys = union_all(table.select(*on) for table in tables)
        spark = keys.sparkSession
        num_partitions = estimate_num_partitions(
            spark, estimate_scan_bytes(keys), PACKED_EXPANSION_FACTOR
        )
        return cls(
            HotKeys.find(keys, on),
            max(spark.sparkContext.defaultParallelism, num_partitions),
        )

    @property
    def column(self) -> str:
        """The name of the placement column, which holds the packed key."""
        return placement_column_name(self.hot.on)

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by key, assigning each hot-key row to one salt bucket."""
        return self._shuffled(self.hot.cut(df))

    def place_lookup(self, lookup: DataFrame) -> DataFrame:
        """Repartition a lookup table by key, replicating hot-key rows to every salt bucket."""
        return self._shuffled(self.hot.repeated(lookup))

    def with_key(self, partitioned_df: DataFrame) -> DataFrame:
        """Restore the key columns by unpacking the placement column."""
        return partitioned_df.withColumns(unpack_string_key(self.column, self.hot.on))

    @contextmanager
    def kept(
        self, partitioned_df: DataFrame, eager: bool = True
    ) -> Iterator[DataFrame]:
        """Cache a partitioned table for reuse across jobs and yield it with its key columns.

        Caching preserves the partitioning, which writing to files would lose, and Spark recomputes
        lost partitions. Spark only relies on that partitioning once the cache is populated. Without
        ``eager``, the first job to read the table populates it and should finish before others start.
        """
        cached = partitioned_df.sortWithinPartitions(self.column).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            if eager:
                cached.count()
            yield self.with_key(cached)
        finally:
            cached.unpersist()

    def _shuffled(self, salted_df: DataFrame) -> DataFrame:
        if self.hot:
            salted_df = salted_df.withColumn(PIECE, col(PIECE).cast("string"))
        key_cols = self.hot.salted_key
        packed = salted_df.withColumn(self.column, pack_string_key(key_cols)).drop(
            *key_cols
        )
        return packed.repartition(self.tasks, self.column)
