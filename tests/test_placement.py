"""Tests for co-partitioning tables by key so joins need no further shuffle. Keys are synthetic."""

from meterhouse.operators.keys import encode_key
from meterhouse.operators.placement import Placement
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows, get_physical_plan

IDS = {None: 0, "": 1, "7": 2, "07": 3, "7 ": 4, "F": 5}


def test_copartitioned_key_encoding_needs_no_extra_shuffle(spark):
    keys = [*IDS, "unlisted", *[None] * 100]
    df = create_literal_table(spark, list(enumerate(keys)), "line int, key string")
    dimension_df = create_literal_table(
        spark, list(IDS.items()), "key string, key_id long"
    )
    placement = Placement.of([df], ["key"])
    with (
        placement.kept(placement.place(df.repartition(3, "line"))) as partitioned_df,
        placement.kept(placement.place_lookup(dimension_df)) as lookup_df,
    ):
        assert (
            partitioned_df.filter("key IS NULL")
            .select(placement.column)
            .distinct()
            .count()
            > 1
        )
        encoded_df = encode_key(
            partitioned_df, lookup_df, "key", "key_id", "left"
        ).select("line", "key_id")
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(encoded_df)
        assert "BroadcastExchange" not in get_physical_plan(encoded_df)
        assert_same_rows(encoded_df, enumerate(map(IDS.get, keys)))


def test_aggregation_that_populates_lazy_cache_needs_no_extra_shuffle(spark):
    df = create_literal_table(
        spark, list(enumerate([*IDS, *IDS])), "line int, key string"
    )
    placement = Placement.of([df], ["key"])
    with placement.kept(placement.place(df), eager=False) as partitioned_df:
        keys_df = placement.with_key(
            partitioned_df.select(placement.column).distinct()
        ).select("key")
        assert_same_rows(keys_df, zip(IDS))
        plan_above_scan, scan, _ = get_physical_plan(keys_df).partition(
            "InMemoryTableScan"
        )
        assert scan and "Exchange" not in plan_above_scan
