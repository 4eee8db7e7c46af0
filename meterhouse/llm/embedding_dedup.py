"""Group near-duplicate vectors by cross-polytope LSH (Andoni et al., NeurIPS 2015).

Each vector is rotated pseudo-randomly by sign flips and fast Hadamard transforms, and hashed to the
nearest signed axis. Several hashes are combined into its primary bucket key in each hash table.
Multi-probe lookup also checks the next closest buckets. Vectors probing a bucket are compared with
those indexed in it by exact cosine similarity, and each pair is counted only in the first table
where it collides.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.arrays import mix64
from meterhouse.llm.joins import split_by_bloom_filter
from meterhouse.llm.tiles import (
    assign_tiles,
    map_tiles,
    split_tile_sides,
    local_component_roots,
    with_component_ids,
)
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize

# Three rounds of sign flips and Hadamard transforms approximate a random rotation.
ROTATION_ROUNDS = 3
MIN_DIMENSIONS = 64
MAX_COMPONENTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeConfig:
    """LSH index parameters: the number of ``tables``, and the ``hashes`` and ``probes`` per table.

    The defaults miss fewer than one pair in a thousand at a cosine similarity of 0.98. Each extra
    hash makes random collisions about 100 times rarer, but needs more tables for the same recall.
    """

    tables: int = 10
    hashes: int = 3
    probes: int = 4
    block_vectors: int = 1024
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the primary bucket."""
        padded_dim = max(MIN_DIMENSIONS, 1 << (vectors.shape[1] - 1).bit_length())
        counters = np.arange(
            ROTATION_ROUNDS * padded_dim * self.tables * self.hashes, dtype=np.uint64
        )
        random_bits = mix64(mix64(counters) + np.uint64(self.seed)) & np.uint64(1)
        signs = (1 - 2 * random_bits.astype(np.float32)).reshape(
            ROTATION_ROUNDS, padded_dim, 1, -1
        )
        padded = np.pad(
            _rescale_vectors(vectors), ((0, 0), (0, padded_dim - vectors.shape[1]))
        ).astype(np.float32)
        batches = np.array_split(
            padded, 1 + len(padded) * signs[0].size // MAX_COMPONENTS_PER_BATCH
        )
        return np.concatenate(
            [
                self._probed(_rotate_vectors(batch, signs))
                for batch in batches
                if len(batch)
            ]
        )

    def _probed(self, rotated: np.ndarray) -> np.ndarray:
        """Build probe keys from the lowest-cost combinations of each hash's two nearest axes."""
        values = rotated.reshape(len(rotated), self.tables, self.hashes, -1)
        magnitudes = np.abs(values)
        nearest_axis = magnitudes.argmax(axis=-1, keepdims=True)
        np.put_along_axis(magnitudes, nearest_axis, -1, axis=-1)
        top_two_axes = np.concatenate(
            (nearest_axis, magnitudes.argmax(axis=-1, keepdims=True)), axis=-1
        )
        projections = np.take_along_axis(values, top_two_axes, axis=-1)
        vertices = (2 * top_two_axes + (projections < 0)).astype(np.uint64)

        candidate_probes = np.array(list(product((0, 1), repeat=self.hashes)))
        costs = np.diff(np.abs(projections))[..., 0] ** 2 @ candidate_probes.T
        selected_probes = candidate_probes[
            costs.argsort(axis=-1, kind="stable")[..., : self.probes]
        ]
        keys = np.zeros(selected_probes.shape[:-1], np.uint64)
        for hash_idx in range(self.hashes):
            vertex = np.take_along_axis(
                vertices[:, :, hash_idx], selected_probes[..., hash_idx], axis=-1
            )
            keys = mix64(keys + vertex)
        return keys.view(np.int64)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (length must be a power of two)."""
    result, stride = values * len(values) ** -0.5, 1
    while stride < len(values):
        pairs = result.reshape(len(values) // (2 * stride), 2, -1)
        result = np.stack(
            (pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]), axis=1
        )
        stride *= 2
    return result.reshape(values.shape)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    index: CrossPolytopeConfig = CrossPolytopeConfig(),
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    For each row, return ``vec_id``, ``n_links`` (the number of rows linked to it), ``component_id``
    (the smallest id in its connected component) and ``kept`` (true for that smallest id). Pairs
    below the threshold are never linked directly.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are not compared. Repeated rows count as
    duplicates of each other. Null ids are skipped when choosing ``component_id``. Other columns
    are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    digest_parts = (
        xxhash64(lit(salt), "label", embedding).alias(salt) for salt in ("a", "b")
    )
    digest = when(is_valid, struct(*digest_parts)).alias("digest")
    rows_df = vectors_df.select("vec_id", "label", embedding.alias("embedding"), digest)

    nodes_df = _deduplicate_vectors(rows_df, index)
    members_df = _bucket_members(nodes_df, index)
    hashed_df = nodes_df.select("node", "copies", "embedding", "keys")
    tiles_df = assign_tiles(members_df).join(hashed_df, "node")
    compare_tile = partial(_compare_tile_vectors, threshold, index.tables)
    matches_df = materialize(
        map_tiles(tiles_df, compare_tile, "node bigint, root bigint, links bigint")
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_metadata_df = nodes_df.select("node", "digest", "first_id", "copies")
    components_df = with_component_ids(
        node_metadata_df, matches_df.select("node", "root")
    ).join(link_counts_df, "node", "left")
    groups_df = lookup_join(
        rows_df.select("vec_id", "digest"), components_df, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    result_df = materialize(
        groups_df.withColumn("kept", expr("vec_id <=> component_id"))
    )
    discard(nodes_df, members_df, matches_df)
    return result_df


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to near unit magnitude, using a power of two to avoid precision loss."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate_vectors(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    values = vectors.T[:, :, None]
    for round_signs in signs:
        values = hadamard_transform(np.ascontiguousarray(values * round_signs))
    return np.moveaxis(values, 0, -1)


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _deduplicate_vectors(rows_df: DataFrame, index: CrossPolytopeConfig) -> DataFrame:
    """Deduplicate by label and vector into ``node`` rows with a ``copies`` count and LSH keys."""

    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(vectors), index.tables, index.probes), np.int64)
        for length in np.unique(lengths):
            keys[lengths == length] = index.keys(
                _lists_to_matrix(vectors.filter(lengths == length))
            )
        offsets = np.arange(len(vectors) + 1) * index.tables * index.probes
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    deduplicated_df = (
        rows_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("embedding").alias("embedding"),
        )
    )
    keys = arrow_udf(compute_bucket_keys, "array<bigint>")("embedding")
    return materialize(
        deduplicated_df.withColumns(
            {"keys": keys, "node": monotonically_increasing_id()}
        )
    )


def _bucket_members(nodes_df: DataFrame, index: CrossPolytopeConfig) -> DataFrame:
    """Return the members of buckets with a primary entry (``leads``) and at least one other entry."""
    probes_df = nodes_df.select("*", posexplode("keys").alias("slot", "key"))
    entries_df = probes_df.withColumn(
        "table", expr(f"slot div {index.probes}")
    ).selectExpr(
        "xxhash64(label, size(embedding), table, key) AS bucket",
        "node",
        "table",
        f"slot % {index.probes} = 0 AS leads",
    )
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        count_if("leads").alias("residents"), count("*").alias("size")
    )
    buckets_df = materialize(
        bucket_sizes_df.filter("residents > 0 AND size > 1").selectExpr(
            "bucket",
            f"ceil(residents / {index.block_vectors}) AS left_blocks",
            f"ceil(size / {index.block_vectors}) AS right_blocks",
        )
    )
    members_df = materialize(
        lookup_join(
            split_by_bloom_filter(entries_df, buckets_df, ["bucket"])[0],
            buckets_df,
            ["bucket"],
        )
    )
    discard(buckets_df)
    return members_df


def _compare_tile_vectors(
    threshold: float, tables: int, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return each linked node's link count and connected component root within this tile."""
    vectors, (left, right) = _rescale_vectors(
        _lists_to_matrix(tile["embedding"])
    ), split_tile_sides(tile)
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    rows, columns = np.nonzero((similarities >= threshold) & (left[:, None] != right))
    left_idx, right_idx = left[rows], right[columns]

    keys = _lists_to_matrix(tile["keys"]).reshape(len(tile), tables, -1)
    current_table = tile["table"][0].as_py()

    def probes_primary_bucket(
        query_idx: np.ndarray, target_idx: np.ndarray, table_idx: int
    ) -> np.ndarray:
        return (keys[query_idx, table_idx] == keys[target_idx, table_idx, :1]).any(
            axis=1
        )

    for earlier_table in range(current_table):
        if not len(left_idx):
            return None
        is_new_pair = ~(
            probes_primary_bucket(right_idx, left_idx, earlier_table)
            | probes_primary_bucket(left_idx, right_idx, earlier_table)
        )
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
    # If two vectors probe each other's primary buckets, count the pair only in the first one's.
    is_canonical_pair = (left_idx < right_idx) | ~probes_primary_bucket(
        left_idx, right_idx, current_table
    )
    left_idx = left_idx[is_canonical_pair]
    right_idx = right_idx[is_canonical_pair]

    node_ids = np.asarray(tile["node"])
    copy_counts = np.asarray(tile["copies"])
    endpoints = np.concatenate((left_idx, right_idx))
    neighbors = np.concatenate((right_idx, left_idx))
    link_counts = np.bincount(endpoints, copy_counts[neighbors], len(tile)).astype(
        np.int64
    )
    root_ids = node_ids[local_component_roots(len(tile), left_idx, right_idx)]
    return pa.record_batch(
        {"node": node_ids, "root": root_ids, "links": link_counts}
    ).filter(link_counts > 0)
