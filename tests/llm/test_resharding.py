"""Test transfer plans against their lower bounds and resharded output against the input rows."""

import random
from collections import Counter
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.flow import MinCostFlowNetwork
from meterhouse.llm.resharding import ShardedCorpus, plan_transfers
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "Shard": pa.int8(), "row": pa.int8()}
)
SHARD_SIZES = st.lists(st.integers(0, 50), min_size=1, max_size=8)


def write_shards(folder: Path, *shards: list[tuple]) -> str:
    folder.mkdir()
    for shard_id, rows in enumerate(shards):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
        )
        pq.write_table(table, folder / f"{shard_id}.parquet")
    return str(folder)


def test_augmenting_path_can_cancel_earlier_flow():
    network = MinCostFlowNetwork()
    costs = {"sa": 1, "ab": 1, "bt": 1, "sb": 5, "at": 5, "st": 20}
    arcs = {name: network.add(*name, 1, cost) for name, cost in costs.items()}
    network.add("start", "s", 2)
    network.solve("start", "t")
    assert {name for name, arc in arcs.items() if arc.flow} == {"sa", "at", "sb", "bt"}


@given(
    SHARD_SIZES, SHARD_SIZES, st.lists(st.sampled_from("xyz"), min_size=8, max_size=8)
)
def test_plan_minimizes_cross_shard_and_cross_zone_transfers(sizes, capacities, zones):
    capacities[-1] += max(0, sum(sizes) - sum(capacities))
    plan = plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(zones)))
    sent, received = Counter(), Counter()
    for (src, dst), amount in plan.items():
        sent[src] += amount
        received[dst] += amount
    assert sent == Counter(dict(enumerate(sizes)))
    assert received <= Counter(dict(enumerate(capacities)))
    for locations in (range(8), zones):
        excess = Counter()
        for location, size, capacity in zip_longest(
            locations, sizes, capacities, fillvalue=0
        ):
            excess[location] += size - capacity
        moved = sum(
            amount
            for (src, dst), amount in plan.items()
            if locations[src] != locations[dst]
        )
        assert moved == (+excess).total()


def test_plan_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="don't fit"):
        plan_transfers({0: 10}, [4, 5])


def test_resharding_up_and_down_preserves_rows_and_balances_sizes(
    spark, as_if_large, tmp_path
):
    rng = random.Random(0)
    rows = [(n, "é" * rng.randint(0, 300), 1, 2) for n in range(1500)] + [
        (None, None, 1, 2)
    ] * 800
    folder = write_shards(tmp_path / "old 100% Ω", rows[:40], [], rows[40:])
    corpus = ShardedCorpus.from_files(spark, folder)
    for num_shards in (7, 3):
        corpus.reshard(num_shards, str(tmp_path / f"into {num_shards}"))
        corpus = ShardedCorpus.load(spark, str(tmp_path / f"into {num_shards}"))
        records = corpus.read().collect()
        assert_same_rows([record.row for record in records], rows)
        for shard in range(num_shards):
            shard_records = [record for record in records if record.shard == shard]
            assert sorted(record.slot for record in shard_records) == list(
                range(len(shard_records))
            )
            target_size = corpus.sizes().total() / num_shards
            assert sum(record.size for record in shard_records) == pytest.approx(
                target_size, rel=0.01
            )


def test_unsplit_files_are_not_rewritten(spark, tmp_path):
    rows = [(n, "text", 0, 0) for n in range(100)]
    old = ShardedCorpus.from_files(
        spark, write_shards(tmp_path / "old", rows[:10], rows[10:])
    )
    new = old.reshard([600, 1400], str(tmp_path / "new"))
    assert new.sizes() == {0: 600, 1: 1400}
    assert set(old.parts) & set(new.parts) == {old.parts[0]}
    assert new.reshard([600, 1400, 0], str(tmp_path / "same")).parts == new.parts
    assert not (tmp_path / "same" / "data").exists()


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 400_000, 0, 0)]], ids=["empty", "one row"]
)
def test_resharding_handles_fewer_rows_than_shards(spark, tmp_path, rows):
    corpus = ShardedCorpus.from_files(spark, write_shards(tmp_path / "old", rows))
    records = corpus.reshard(4, str(tmp_path / "new")).read().collect()
    assert [(record.row, record.slot) for record in records] == [
        (row, 0) for row in rows
    ]
