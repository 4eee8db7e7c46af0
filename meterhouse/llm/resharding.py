"""Reshard a stored corpus with minimal data movement.

A minimum-cost flow over the shard sizes determines how many bytes move from each old shard to each
new one. Blocks of rows are then assigned to those transfers, and only split files are rewritten.
A shard is a list of files, so all other files are reused by reference.
"""

import heapq
import json
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length, struct
from pyspark.sql.types import StructType

from meterhouse.llm.flow import Arc, MinCostFlowNetwork
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize
from meterhouse.sources import files
from meterhouse.sources.literals import create_literal_table

ROW_OVERHEAD_BYTES = 16
# Approximate number of blocks per new shard.
BLOCKS_PER_SHARD = 128
# Per-byte cost of a move within a zone, and the additional cost of a cross-zone move.
MOVE_COST, CROSSING_COST = 2, 1
MANIFEST_FILENAME = "_shards.json"


def row_size() -> Column:
    """Return a row's size in bytes: its UTF-8 ``text`` length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def even_capacities(total_bytes: int, num_shards: int) -> list[int]:
    """Split ``total_bytes`` across ``num_shards`` as evenly as possible."""
    return [
        total_bytes // num_shards + (shard < total_bytes % num_shards)
        for shard in range(num_shards)
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes to transfer per (old shard, new shard) pair, including those left in place.

    The plan minimizes total bytes moved, then bytes moved between ``zones``, such as racks. Moves
    are routed through one hub per zone, so the network grows linearly with the number of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError(
            f"{sum(sizes.values())} bytes don't fit into {sum(capacities)}"
        )
    network = MinCostFlowNetwork()
    get_zone = (zones or {}).get
    in_place_arcs = {}
    outbound_arcs = defaultdict(dict)
    inbound_arcs = defaultdict(dict)
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        zone = get_zone(shard)
        outbound_arcs[zone][shard] = network.add(
            ("old", shard), ("hub", zone), cost=MOVE_COST
        )
        if shard < len(capacities):
            in_place_arcs[shard] = network.add(("old", shard), ("new", shard))
    for shard, capacity in enumerate(capacities):
        inbound_arcs[get_zone(shard)][shard] = network.add(
            ("hub", get_zone(shard)), ("new", shard)
        )
        network.add(("new", shard), "sink", capacity)
    hubs = list(outbound_arcs | inbound_arcs)
    for zone in hubs:
        network.add(("hub", zone), "backbone", cost=CROSSING_COST)
        network.add("backbone", ("hub", zone))
    network.solve("source", "sink")

    transfers = Counter(
        {(shard, shard): arc.flow for shard, arc in in_place_arcs.items() if arc.flow}
    )
    cross_zone_supply = deque()
    cross_zone_demand = deque()
    for zone in hubs:
        supply = _get_arc_flows(outbound_arcs[zone])
        demand = _get_arc_flows(inbound_arcs[zone])
        transfers.update(dict(_match_supply_to_demand(supply, demand)))
        cross_zone_supply += supply
        cross_zone_demand += demand
    transfers.update(
        dict(_match_supply_to_demand(cross_zone_supply, cross_zone_demand))
    )
    return dict(transfers)


@dataclass(frozen=True, order=True)
class ShardFile:
    """Metadata for a Parquet file: its shard, URI, row count and total row size in bytes."""

    shard: int
    path: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedCorpus:
    """Parquet files with a ``text`` column. Each shard is the ordered concatenation of its files.

    No row id is required. Null texts, duplicate rows and columns of any name are preserved.
    """

    spark: SparkSession
    schema: StructType
    parts: Sequence[ShardFile]

    @classmethod
    def from_files(cls, spark: SparkSession, table_path: str) -> "ShardedCorpus":
        """Create one shard per non-empty file of a plain Parquet table, ordered by path."""
        df = spark.read.option("recursiveFileLookup", True).parquet(table_path)
        parts = [
            ShardFile(shard, *stats)
            for shard, stats in enumerate(_collect_file_stats(df))
        ]
        return cls(spark, df.schema, parts)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "ShardedCorpus":
        """Load a corpus from the manifest that ``reshard`` wrote to ``directory``."""
        manifest = json.loads(
            files.read_text(spark, files.join(directory, MANIFEST_FILENAME))
        )
        parts = [ShardFile(*part) for part in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), parts)

    def sizes(self) -> Counter:
        """Return the size in bytes of each non-empty shard."""
        sizes = Counter()
        for part in self.parts:
            sizes[part.shard] += part.size
        return sizes

    def read(self) -> DataFrame:
        """Return each ``row`` as a struct, with its ``size``, ``shard`` and zero-based ``slot``."""
        row_counts, file_offsets = Counter(), []
        for part in self.parts:
            file_offsets.append((part.path, part.shard, row_counts[part.shard]))
            row_counts[part.shard] += part.rows
        offsets_df = create_literal_table(
            self.spark, file_offsets, "path string, shard int, first_slot bigint"
        )
        joined_df = lookup_join(self._stored(self.parts), offsets_df, ["path"])
        return joined_df.selectExpr(
            "row", "size", "shard", "first_slot + position AS slot"
        )

    def reshard(
        self,
        capacities: Sequence[int] | int,
        output_dir: str,
        zones: Mapping[int, Hashable] | None = None,
    ) -> "ShardedCorpus":
        """Redistribute rows into shards, given their byte capacities or a number of equal shards.

        Rows are never split, so a shard may miss its planned size by a few of the smallest blocks,
        or by one larger row. New files are written to ``output_dir``, followed by a manifest that
        commits them. Existing files are never modified, and the manifest may still reference them.
        """
        sizes = self.sizes()
        if isinstance(capacities, int):
            capacities = even_capacities(sizes.total(), capacities)
        quotas = defaultdict(dict)
        for (old_shard, new_shard), num_bytes in plan_transfers(
            sizes, capacities, zones
        ).items():
            quotas[old_shard][new_shard] = num_bytes

        parts, files_to_split = _assign_whole_files(self.parts, quotas)
        if files_to_split:
            block_size = max(1, sizes.total() // (len(capacities) * BLOCKS_PER_SHARD))
            parts += self._rewrite(
                files_to_split, quotas, block_size, files.join(output_dir, "data")
            )
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": list(map(astuple, parts)),
        }
        files.create_text(
            self.spark, files.join(output_dir, MANIFEST_FILENAME), json.dumps(manifest)
        )
        return ShardedCorpus(self.spark, self.schema, parts)

    def _stored(self, parts: Sequence[ShardFile]) -> DataFrame:
        """Read files into columns ``row``, ``size``, ``path`` and ``position`` (the row index)."""
        data_cols = [struct("*").alias("row"), row_size().alias("size")]
        if not parts:
            placeholder_cols = [
                lit("").alias("path"),
                lit(0).cast("bigint").alias("position"),
            ]
            return self.spark.createDataFrame([], self.schema).select(
                *data_cols, *placeholder_cols
            )
        df = self.spark.read.schema(self.schema).parquet(
            *(unquote(p.path) for p in parts)
        )
        metadata = df.metadataColumn("_metadata")
        location_cols = [
            metadata.file_path.alias("path"),
            metadata.row_index.alias("position"),
        ]
        return df.select(*data_cols, *location_cols)

    def _rewrite(
        self,
        files_to_split: Sequence[ShardFile],
        quotas: Mapping[int, Mapping[int, int]],
        block_size: int,
        output_dir: str,
    ) -> list[ShardFile]:
        """Split files into blocks, assign the blocks to the remaining quotas and write them out."""
        file_stats = [
            (part.path, file_id, part.shard, part.rows, -(-part.size // block_size))
            for file_id, part in enumerate(files_to_split)
        ]
        schema = "path string, file int, shard int, rows bigint, blocks bigint"
        files_df = create_literal_table(self.spark, file_stats, schema)
        # Blocks in a file grow from near zero to twice block_size. Small blocks top up the quotas.
        block_id = expr("floor(blocks * sqrt(position / rows))")
        rows_df = lookup_join(
            self._stored(files_to_split), files_df, ["path"]
        ).withColumn("block", block_id)

        def assign_shard_blocks(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
            return _assign_blocks(blocks, quotas[key[0]])

        block_sizes_df = rows_df.groupBy("shard", "file", "block").agg(
            F.sum("size").alias("size")
        )
        assignments_df = block_sizes_df.groupBy("shard").applyInPandas(
            assign_shard_blocks, "file int, block bigint, target int"
        )
        moves_df = materialize(assignments_df)

        # The partition column must not collide with an existing column.
        partition_col = "shard"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        routed_df = lookup_join(rows_df, moves_df, ["file", "block"])
        routed_df.select("row.*", col("target").alias(partition_col)).write.parquet(
            output_dir, None, partition_col
        )
        discard(moves_df)
        written_files = _collect_file_stats(self.spark.read.parquet(output_dir))
        return [
            ShardFile(int(path.split("/")[-2].split("=")[1]), path, *stats)
            for path, *stats in written_files
        ]


def _get_arc_flows(arcs: Mapping[int, Arc]) -> deque:
    return deque([shard, arc.flow] for shard, arc in arcs.items() if arc.flow)


def _match_supply_to_demand(
    supply: deque, demand: deque
) -> Iterator[tuple[tuple[int, int], int]]:
    """Match a hub's inflows to its outflows, consuming both queues in place until one is empty."""
    while supply and demand:
        amount = min(supply[0][1], demand[0][1])
        yield (supply[0][0], demand[0][0]), amount
        for queue in (supply, demand):
            queue[0][1] -= amount
            if not queue[0][1]:
                queue.popleft()


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the path, row count and total row size of each file, sorted by path."""
    by_file = df.groupBy(df.metadataColumn("_metadata").file_path)
    return sorted(map(tuple, by_file.agg(count("*"), F.sum(row_size())).collect()))


def _assign_whole_files(
    parts: Sequence[ShardFile], quotas: Mapping[int, dict[int, int]]
) -> tuple[list[ShardFile], list[ShardFile]]:
    """Assign each file to a shard with enough quota, preferring its current shard.

    Decrements ``quotas`` in place. Returns the assigned files and the files that must be split.
    """
    assigned_files, files_to_split = [], []
    for part in parts:
        quota = quotas[part.shard]
        target = next(
            (t for t in (part.shard, *quota) if quota.get(t, 0) >= part.size), None
        )
        if target is None:
            files_to_split.append(part)
        else:
            quota[target] -= part.size
            assigned_files.append(ShardFile(target, part.path, part.rows, part.size))
    return assigned_files, files_to_split


def _assign_blocks(blocks: pd.DataFrame, quota: Mapping[int, int]) -> pd.DataFrame:
    """Assign an old shard's blocks, largest first, each to the target with the most quota left."""
    sorted_blocks = blocks.sort_values(["size", "file", "block"], ascending=False)
    quota_heap = sorted((-amount, target) for target, amount in quota.items())
    targets = []
    for size in sorted_blocks["size"].tolist():
        neg_remaining, target = quota_heap[0]
        heapq.heapreplace(quota_heap, (neg_remaining + size, target))
        targets.append(target)
    return sorted_blocks[["file", "block"]].assign(target=targets)
