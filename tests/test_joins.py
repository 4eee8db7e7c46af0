"""Tests for lookup joins, hot key handling and surrogate key encoding."""

import pytest
from pyspark.sql.functions import col, count, isnull, lit, spark_partition_id

from meterhouse.operators import keys, skew
from meterhouse.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_with_stats,
)
from meterhouse.operators.skew import HotKeys, apply_by_key_skew
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows, get_physical_plan, settings

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with a null key."""
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key"
    )


@pytest.fixture
def dimension(spark):
    return create_literal_table(
        spark, [(0, None), (1, "a"), (2, "a"), (3, "")], "id bigint, code string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_rows = [(None, "twice"), (None, "listed"), (1, "once"), (-1, "unused")]
    lookup_df = create_literal_table(spark, lookup_rows, "key bigint, label string")
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, expected_df.collect())


def test_hot_key_is_spread_across_partitions(spark, as_if_large, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup_join(skewed, skewed.distinct(), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < ROW_COUNT / 8


def test_lookup_is_broadcast_only_within_threshold(spark):
    large_df = spark.range(1_000_000).selectExpr("id % 2 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(large_df.distinct())
        joined_df = lookup_join(
            large_df, materialize_with_stats(large_df.distinct()), ["key"]
        )
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_hot_and_regular_keys_use_different_transforms(skewed):
    def tag_route(name):
        return lambda df: df.select(
            isnull("key").alias("hot"), lit(name).alias("route")
        )

    hot_keys = HotKeys.find(skewed, ["key"])
    routed_df = apply_by_key_skew(
        skewed, hot_keys, tag_route("gathered"), tag_route("spread")
    )
    expected = [
        (True, "spread", ROW_COUNT // 3),
        (False, "gathered", 2 * ROW_COUNT // 3),
    ]
    assert_same_rows(routed_df.groupBy("hot", "route").count(), expected)
    assert not HotKeys.find(skewed.dropna(), ["key"])


def test_encode_key_is_null_safe_and_fans_out_on_duplicate_codes(spark, dimension):
    df = create_literal_table(
        spark, [(None, 1), ("a", 2), ("", 3), ("b", 4)], "code string, n int"
    )
    matched = [(1, 0), (2, 1), (2, 2), (3, 3)]
    assert_same_rows(keys.encode_key(df, dimension, "code", "id"), matched)
    assert_same_rows(
        keys.encode_key(df, dimension, "code", "id", "left"), [*matched, (4, None)]
    )


def test_encode_and_decode_with_role_playing_dimension(spark, dimension):
    df = create_literal_table(spark, [("", None)], "code string, next_code string")
    encoded_df = keys.encode_key(df, dimension, "code", "id")
    encoded_df = keys.encode_key(encoded_df, dimension, "code", "id", role="next_")
    assert encoded_df.first().asDict() == {"id": 3, "next_id": 0}
    assert keys.decode_key(encoded_df, dimension, "id").first().asDict() == {
        "next_id": 0,
        "code": "",
    }


def test_observed_lookup_keeps_unknown_keys_and_drops_unused_keys(spark, dimension):
    df = create_literal_table(spark, [("b",), ("b",), (None,)], "code string")
    assert_same_rows(
        keys.build_observed_lookup(df, dimension, "code"), [("b", None), (None, 0)]
    )


def test_new_member_ids_continue_from_max_id(spark, dimension):
    df = create_literal_table(spark, [("z",), (None,), ("b",), ("z",)], "code string")

    def assign_ids(new_keys_df):
        return keys.build_key_dimension([new_keys_df], "code", "id")

    assert_same_rows(
        keys.build_new_members(dimension, df, "code", assign_ids), [(4, "b"), (5, "z")]
    )


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("int", "double")]
)
def test_salted_join_matches_keys_of_different_types(spark, as_if_large, types):
    keys_df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id < 3000, 7, id) AS key"
    )
    df = keys_df.select(col("key").cast(types[0]))
    lookup_df = spark.range(4000).select(col("id").cast(types[1]).alias("key"))
    assert lookup_join(df, lookup_df, ["key"]).count() == 4000


def test_detects_hot_keys_from_preaggregated_counts(skewed):
    counts_df = skewed.groupBy("key").agg(count("*").alias(skew.ROWS))
    assert HotKeys.find(counts_df, ["key"]) == HotKeys.find(skewed, ["key"])


def test_detects_hot_values_for_multiple_keys_from_one_sample(skewed):
    df = skewed.selectExpr("key", "monotonically_increasing_id() AS line", "7L AS same")
    by_key_df, by_pair_df, by_line_df = skew.find_hot_keys(
        df, [["key"], ["key", "same"], ["line"]]
    )
    assert_same_rows(by_key_df.drop(skew.ROWS), [(None,)])
    assert_same_rows(by_pair_df.drop(skew.ROWS), [(None, 7)])
    assert HotKeys.find(by_key_df, ["key"]) and not HotKeys.find(by_line_df, ["line"])


def test_empty_table_has_no_hot_keys(skewed):
    (hot_keys_df,) = skew.find_hot_keys(skewed.filter("key < 0"), [["key"]])
    assert hot_keys_df.columns == ["key", skew.ROWS] and hot_keys_df.isEmpty()
