"""Pack documents into fixed-length sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its smallest piece is then
swapped for two unpacked pieces if that leaves less unused space.

Pieces of equal length are interchangeable, so the packing of the whole corpus is planned from its
length histogram, whose size depends only on the capacity. The executors then rank the pieces and
look up their placements. No space is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from meterhouse.errors import InputError
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import with_dense_ids, nulls_last
from meterhouse.scratch import discard, materialize
from meterhouse.sources.literals import create_literal_table

PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Compute a bin-packing plan from a histogram of piece lengths.

    Yields ``(pattern, repeats)`` pairs: the number of pieces of each length in a sequence, and the
    number of sequences that use that pattern.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        pattern, free_space = Counter(), capacity
        while (
            candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])
        ).size:
            length = int(candidate_lengths[-1])
            pattern[length] = min(int(remaining_counts[length]), free_space // length)
            remaining_counts[length] -= pattern[length]
            free_space -= length * pattern[length]

        smallest = min(pattern)
        if free_space and pattern.total() > 1:
            pair = _find_best_fit_pair(remaining_counts, free_space + smallest)
            if sum(pair) > smallest:
                pattern = pattern - Counter([smallest]) + Counter(pair)
                remaining_counts[smallest] += 1
                np.subtract.at(remaining_counts, pair, 1)

        extra_repeats = min(
            int(remaining_counts[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining_counts[length] -= extra_repeats * count
        yield pattern, 1 + extra_repeats


def pack_pieces(
    pieces_df: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    Each piece must have a ``length`` between 1 and ``capacity``. Pieces of equal length are placed
    in ``order_by`` order; those columns may contain nulls and ties. Duplicate rows are packed
    separately. Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns
    pass through.
    """
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    nested_df = materialized_df.select(
        col("length").cast("bigint"), struct("*").alias("content")
    )
    sort_keys = nulls_last("length", *(col("content")[name] for name in order_by))
    ranked_df = with_dense_ids(nested_df, sort_keys, "rank")
    discard(materialized_df)

    placements = list(_assign_rank_ranges(histogram, capacity))
    plan_df = materialize(
        create_literal_table(pieces_df.sparkSession, placements, PLACEMENT_SCHEMA)
    )
    in_range = expr("rank >= first_rank AND rank < end_rank")
    return lookup_join(ranked_df, plan_df, ["length"], where=in_range).selectExpr(
        "content.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two remaining pieces that best fill ``free_space``, or ``[]``."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        [int(shorter[pair_sums.argmax()]), int(longer[pair_sums.argmax()])]
        if pair_sums.any()
        else []
    )


def _assign_rank_ranges(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Assign ranges of length-ranked pieces to patterns, yielding ``PLACEMENT_SCHEMA`` rows."""
    next_rank, cumulative_count = {}, 0
    for length in sorted(histogram):
        next_rank[length], cumulative_count = (
            cumulative_count,
            cumulative_count + histogram[length],
        )
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += length * count
        sequence_id += repeats
