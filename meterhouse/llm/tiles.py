"""Compare hash bucket members without materializing pairs or sending a large bucket to one task.

A bucket's comparisons form a matrix of its *leading* members against all its members. The matrix is
partitioned into tiles of bounded weight, and each task processes one tile's members at a time.
Most buckets fit in a single small tile, while a skewed bucket is distributed across the cluster.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, inline, xxhash64
from pyspark.sql.types import StructType

from meterhouse.llm.batches import map_batches
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` where it is on the ``left``, the ``right`` or both.

    ``members`` must have ``bucket``, ``node``, the ``leads`` flag, and the bucket's block counts
    ``left_blocks`` and ``right_blocks``. Each leading member is paired with each member of its
    bucket in exactly one tile.
    """
    with_blocks = members.withColumns(
        {
            "i": expr("if(leads, pmod(xxhash64(bucket, node), left_blocks), -1)"),
            "j": expr("pmod(xxhash64(bucket, node), right_blocks)"),
        }
    )
    column_cells = (
        "transform(sequence(0, left_blocks - 1), x -> struct(x AS x, j AS y))"
    )
    row_cells = "transform(sequence(0, right_blocks - 1), y -> struct(i AS x, y AS y))"
    cells = inline(
        expr(f"if(leads, array_union({column_cells}, {row_cells}), {column_cells})")
    )
    return with_blocks.select("*", cells).select(
        *members.drop("bucket", "left_blocks", "right_blocks").columns,
        xxhash64("bucket", "x", "y").alias("tile"),
        expr("x = i").alias("left"),
        expr("y = j").alias("right"),
    )


def map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``, ordered by ``node``, and concatenate the results.

    Tiles are numerous and mostly tiny, so multiple tiles are sent to Python in each Arrow batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def process_tiles(
            batch: pa.RecordBatch, boundaries: list[int]
        ) -> list[pa.RecordBatch]:
            results = (func(batch[start:end]) for start, end in pairwise(boundaries))
            outputs = [result for result in results if result is not None]
            return [pa.concat_batches(outputs)] if outputs else []

        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            boundaries = [0, *(np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1)]
            yield from process_tiles(batch, boundaries)
            pending = [batch[boundaries[-1] :]]
        for batch in pending:
            yield from process_tiles(batch, [0, len(batch)])

    sorted_members = members.repartition("tile").sortWithinPartitions("tile", "node")
    return map_batches(sorted_members, process_partition, schema)


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left side and right side."""
    return np.flatnonzero(tile["left"]), np.flatnonzero(tile["right"])


def local_component_roots(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each row of a tile to the smallest row index in its connected component.

    The result has one entry per row and encodes exactly the same connectivity as the input edges.
    """
    root = np.arange(num_rows)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each ``node``'s connected component."""
    components = connected_components(edges)
    connected_nodes = lookup_join(
        nodes.select("node", "first_id"), components, ["node"]
    )
    component_ids = materialize(
        connected_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
    )
    node_labels = materialize(
        lookup_join(components, component_ids, ["component"]).drop("component")
    )
    discard(components, component_ids)
    labelled = lookup_join(nodes, node_labels, ["node"], "left")
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))
