"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are first deduplicated into one node. Each node's SetSketch is split into LSH
bands, and nodes that match on an entire band share a bucket. Within a bucket, pairwise similarity
is estimated jointly from the registers, and only nodes in a candidate pair are joined to their text
for verification.

Candidate pairs are never shuffled. Each bucket is first processed in independent blocks, which takes
linear time and is enough to connect a large group of near-duplicates. The remaining cross-block
pairs are then compared exhaustively, skipping nodes already known to be connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from meterhouse.llm import set_sketch
from meterhouse.llm.arrays import (
    as_binary,
    as_matrix,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_slices,
    segment_sums,
)
from meterhouse.llm.batches import map_text_batches
from meterhouse.llm.joins import split_by_bloom_filter
from meterhouse.llm.tiles import (
    assign_tiles,
    map_tiles,
    split_tile_sides,
    with_component_ids,
)
from meterhouse.llm.words import NON_WHITESPACE_MASK, Words
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize

# Target number of shingles per block, and the minimum that each set counts toward that target.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 20, 1 << 10
# Prune a pair without verification only if its estimate is this many standard deviations too low.
MAX_STD_DEVIATIONS = 5.0
PAIRS_PER_BATCH = 1 << 11
ROW = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false-negative rate is 5 in a million at the threshold and falls quickly above it.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 40
    rows: int = 6
    block_shingles: int = BLOCK_SHINGLES


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles, and their counts.

    Words are split on whitespace, and ASCII letters are lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    hash_sets = []
    for chunk in iter_slices(texts):
        words = Words.of(chunk, NON_WHITESPACE_MASK)
        # Pad each text with zeros so that shingles do not span text boundaries.
        padded = np.insert(words.hashes(), np.repeat(words.edges[1:], width), 0)
        rolling_hashes = padded[:-width]
        for offset in range(1, width):
            rolling_hashes = mix64(rolling_hashes) + padded[offset : offset - width]
        starts = words.edges[:-1] + width * np.arange(len(chunk))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            hashes = np.sort(rolling_hashes[start : start + count])
            hash_sets.append(
                np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
            )
    return np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link texts whose similarity meets the threshold and assign each row to its connected component.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept`` (true for rows with that id). Every edge is verified against the full
    shingle sets.

    Null texts and texts with no words are never linked. Rows with a duplicate id are each evaluated
    on their own text. A null id never represents a group, so its row is kept only if every id in the
    group is null. Other columns are ignored.
    """
    sketch = _sketch_column(similarity).alias("sketch")
    sketches = materialize(
        _with_text_hash(docs).select(*ROW, sketch).select(*ROW, "sketch.*")
    )
    nodes = _deduplicate_shingle_sets(sketches)
    edges = _LinkSearch(docs, nodes, similarity).links()
    components = with_component_ids(
        nodes.selectExpr("node", "digest", "doc_id AS first_id"), edges
    )
    labelled = lookup_join(
        sketches, components.select("digest", "component_id"), ["digest"], "left"
    )
    groups = labelled.select(
        *ROW, "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    result = materialize(groups.withColumn("kept", expr("doc_id <=> component_id")))
    discard(sketches, nodes, edges)
    return result


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Only candidates for removal are shuffled.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    key_counts = groups.groupBy(*ROW, "kept").count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    discard(groups)
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    candidates, unmatched = split_by_bloom_filter(keyed, duplicate_keys, ROW)
    flagged = lookup_join(candidates, duplicate_keys, ROW, "left", keys_like=keyed)
    deduplicated = flagged.filter("kept IS NOT FALSE").dropDuplicates(ROW)
    return unmatched.select("row.*").union(deduplicated.select("row.*"))


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def _sketch_column(similarity: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, similarity.shingle_words)
        digest_halves = [
            segment_sums(mix64(hashes), lengths_to_offsets(sizes))
            for hashes in (shingles, ~shingles)
        ]
        registers = set_sketch.build_sketches(
            shingles, sizes, similarity.bands * similarity.rows
        )
        return pa.StructArray.from_arrays(
            [sizes, as_binary(np.column_stack(digest_halves)), as_binary(registers)],
            ["n_shingles", "digest", "registers"],
        )

    return map_text_batches(
        compute_sketches, "n_shingles bigint, digest binary, registers binary", "text"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Create one ``node`` per distinct non-empty shingle set, from the row with the smallest id."""
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), *ROW, "n_shingles", "registers")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row.alias("first"))
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        distinct_sets.select(node_id, "digest", "first.*").drop("unnamed")
    )


@dataclass(frozen=True)
class _LinkSearch:
    docs: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig

    def links(self) -> DataFrame:
        """Materialize enough verified edges to connect all similar nodes."""
        members = self._bucket_members()
        block = pmod(xxhash64("bucket", "node"), col("blocks"))
        side_flags = [lit(True).alias(name) for name in ("leads", "left", "right")]
        tile = xxhash64("bucket", block).alias("tile")
        initial_component = col("node").alias("component")
        edges = self._verified(
            members.select(tile, "node", "band", initial_component, *side_flags),
            members,
        )

        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            components = connected_components(edges)
            cross_block_edges = self._verified(
                self._tiles_across_blocks(multi_block_members, components),
                multi_block_members,
            )
            discard(edges)
            edges = materialize(cross_block_edges.union(components))
            discard(components, cross_block_edges)
        discard(members)
        return edges

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.similarity.block_shingles)

    def _bucket_members(self) -> DataFrame:
        """Return members of non-singleton buckets, keeping the lowest band among identical buckets."""
        band_bytes = self.similarity.rows * set_sketch.REGISTER_DTYPE.itemsize
        band = explode(sequence(lit(0), lit(self.similarity.bands - 1))).alias("band")
        entries = self.nodes.select("*", band).selectExpr(
            f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "band",
            "node",
            f"greatest(n_shingles, {LEAST_SHINGLES}) AS weight",
        )
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.min("band").alias("band"),
                bit_xor(xxhash64("node")).alias("who"),
                self._blocks(F.sum("weight")).alias("blocks"),
            )
            .filter("size > 1")
        )
        first_bucket = min_by("bucket", "band").alias("bucket")
        buckets = materialize(
            shared_buckets.groupBy("who", "blocks").agg(first_bucket).drop("who")
        )
        candidates, _ = split_by_bloom_filter(entries, buckets, ["bucket"])
        members = materialize(lookup_join(candidates, buckets, ["bucket"]))
        discard(buckets)
        return members

    def _tiles_across_blocks(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles comparing members outside a bucket's largest component with all its members."""
        labelled = lookup_join(members, components, ["node"], "left")
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        component_weights = labelled.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight")
        )
        bucket_stats = component_weights.groupBy("bucket").agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("left_blocks"),
        )
        unresolved_buckets = materialize(bucket_stats.filter("left_blocks > 0"))
        return assign_tiles(
            lookup_join(
                labelled, unresolved_buckets, ["bucket"], keys_like=members
            ).selectExpr(
                "bucket",
                "node",
                "band",
                "component",
                "component != largest AS leads",
                "left_blocks",
                "blocks AS right_blocks",
            )
        )

    def _verified(self, tiles: DataFrame, members: DataFrame) -> DataFrame:
        """Find candidate pairs in the tiles of ``members`` by sketch, then verify them on the texts."""
        id_hash = xxhash64("doc_id").alias("id_hash")
        nodes = split_by_bloom_filter(self.nodes, members, ["node"])[0]
        tile_sketches = tiles.join(
            nodes.select("*", id_hash).drop("digest", "doc_id"), "node"
        )
        filter_candidates = partial(_filter_candidate_nodes, self.similarity)
        candidates = materialize(
            map_tiles(tile_sketches, filter_candidates, tile_sketches.schema)
        )

        join_keys = ["id_hash", "text_hash"]
        texts = split_by_bloom_filter(
            _with_text_hash(self.docs).select(id_hash, "text_hash", "text"),
            candidates,
            join_keys,
        )[0]
        candidates_with_text = texts.dropDuplicates(join_keys).join(
            candidates, join_keys
        )
        verify_pairs = partial(_verify_candidate_pairs, self.similarity)
        edges = materialize(
            map_tiles(candidates_with_text, verify_pairs, "a bigint, b bigint")
        )
        discard(candidates)
        return edges


def _find_candidate_pairs(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return unconnected pairs that first match in the tile's band and may meet the threshold."""
    registers = as_matrix(tile["registers"], set_sketch.REGISTER_DTYPE)
    sizes, component, is_leader = (
        np.asarray(tile[name]) for name in ("n_shingles", "component", "leads")
    )
    left, right = split_tile_sides(tile)
    earlier_bands = registers.reshape(len(tile), similarity.bands, -1)[
        :, : tile["band"][0].as_py()
    ]
    band_hashes = (earlier_bands @ mix64(np.arange(similarity.rows, dtype=np.uint64))).T
    pair_mask = (component[left, None] != component[right]) & (
        (left[:, None] < right) | ~is_leader[right]
    )
    pair_mask &= (band_hashes[:, left, None] != band_hashes[:, None, right]).all(axis=0)
    rows, columns = np.nonzero(pair_mask)
    src, dst = left[rows], right[columns]

    threshold = float(similarity.threshold)
    num_registers = registers.shape[1]
    min_matches = (
        num_registers * threshold
        - (MAX_STD_DEVIATIONS + 1) * (num_registers / 4) ** 0.5
    )
    is_candidate = np.zeros(len(src), bool)
    for start in range(0, len(src), PAIRS_PER_BATCH):
        pairs = np.arange(start, min(start + PAIRS_PER_BATCH, len(src)))
        pairs = pairs[
            (registers[src[pairs]] == registers[dst[pairs]]).sum(1) >= min_matches
        ]
        a, b = src[pairs], dst[pairs]
        likelihood = set_sketch.JaccardLikelihood(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        is_candidate[pairs] = likelihood.may_reach(threshold, MAX_STD_DEVIATIONS)
    return src[is_candidate], dst[is_candidate]


def _filter_candidate_nodes(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    rows = np.union1d(*_find_candidate_pairs(similarity, tile))
    return tile.take(rows) if len(rows) else None


def _verify_candidate_pairs(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity, skipping pairs already connected in this tile."""
    src, dst = _find_candidate_pairs(similarity, tile)
    shingles, sizes = shingle_sets(tile["text"], similarity.shingle_words)
    distinct_shingles, codes = np.unique(shingles, return_inverse=True)
    shingle_offsets = lengths_to_offsets(sizes)
    neighbor_offsets = np.searchsorted(src, np.arange(len(tile) + 1))
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()

    initial_component = np.asarray(tile["component"])
    component = initial_component.copy()
    in_row = np.zeros(len(distinct_shingles), np.int32)
    for row in np.flatnonzero(np.diff(neighbor_offsets)):
        neighbors = dst[neighbor_offsets[row] : neighbor_offsets[row + 1]]
        neighbors = neighbors[component[neighbors] != component[row]]
        row_codes = codes[shingle_offsets[row] : shingle_offsets[row + 1]]
        in_row[row_codes] = 1
        neighbor_codes = codes[
            concat_ranges(shingle_offsets[neighbors], sizes[neighbors])
        ]
        overlap = segment_sums(
            in_row[neighbor_codes], lengths_to_offsets(sizes[neighbors])
        ).astype(np.int64)
        in_row[row_codes] = 0
        is_similar = denominator * overlap >= numerator * (
            sizes[row] + sizes[neighbors] - overlap
        )
        if is_similar.any():
            merged_ids = component[np.append(neighbors[is_similar], row)]
            component[np.isin(component, merged_ids)] = merged_ids.min()
    changed = component != initial_component
    return pa.record_batch({"a": initial_component[changed], "b": component[changed]})
