"""Tests for the column, union and profiling operators."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from meterhouse.errors import MissingColumnsError
from meterhouse.operators import columns, unions
from meterhouse.operators.profiling import find_heavy_hitters, profile_table
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows, settings


@pytest.fixture
def rows(spark):
    return create_literal_table(spark, [("01", 1), (None, 2)], "CODE string, n int")


@pytest.mark.parametrize(
    "change",
    [
        lambda df: columns.rename_strict(df, {"code": "rate"}),
        lambda df: columns.drop_strict(df, "code"),
        lambda df: columns.cast_columns(df, {"code": "int"}),
        lambda df: columns.patch_cells(df, lit(True), {"code": lit("x")}),
    ],
    ids=["rename", "drop", "cast", "patch"],
)
def test_column_names_are_case_sensitive(rows, change):
    with pytest.raises(MissingColumnsError, match="lacks code"):
        change(rows)


def test_rename_can_swap_column_names(rows):
    assert columns.rename_strict(rows, {"CODE": "n", "n": "CODE"}).columns == [
        "n",
        "CODE",
    ]


def test_conform_orders_casts_and_adds_missing_columns(rows):
    conformed_df = columns.conform_columns(rows, {"day": "date", "n": "bigint"})
    assert conformed_df.dtypes == [("day", "date"), ("n", "bigint")]
    assert_same_rows(conformed_df, [(None, 1), (None, 2)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_preserves_nulls_and_fails_on_malformed_values(spark, rows, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            columns.cast_columns(rows, {"CODE": "bigint"}), [(1, 1), (None, 2)]
        )
        with pytest.raises(SparkRuntimeException, match="cannot cast CODE to date: 01"):
            columns.cast_columns(rows, {"CODE": "date"}).collect()


def test_patch_updates_only_matching_rows(rows):
    patched_df = columns.patch_cells(rows, col("CODE") == "01", {"n": lit(9)})
    assert_same_rows(patched_df, [("01", 9), (None, 2)])


def test_union_keeps_common_columns_and_preserves_string_codes(spark, rows):
    other_df = create_literal_table(
        spark, [(True, 1), (True, 1)], "extra boolean, CODE int"
    )
    assert_same_rows(
        unions.union_common_columns([rows, other_df]),
        [("01",), (None,), ("1",), ("1",)],
    )


def test_union_tagged_adds_source_column(rows):
    tagged_df = unions.union_tagged({True: rows, False: rows.select("n")}, "test")
    assert_same_rows(tagged_df, [(1, True), (2, True), (1, False), (2, False)])


def test_union_keys_deduplicates_and_keeps_null(rows):
    assert_same_rows(unions.union_keys([rows, rows], "CODE"), [("01",), (None,)])


def test_profile_counts_empty_string_and_nan_as_non_null(spark):
    df = create_literal_table(
        spark, [("", math.nan), (None, None), ("a", 1.0)], "a string, b double"
    )
    expected = [("it's α.β", "string", 3, 2, 1), ("b", "double", 3, 2, 0)]
    assert_same_rows(profile_table(df.toDF("it's α.β", "b")), expected)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id < 200 THEN 'just' WHEN id < 399 THEN 'not quite' ELSE string(id) END"
    df = spark.range(20_000).selectExpr(f"{key_expr} AS key", "string(NULL) AS blank")
    assert_same_rows(
        find_heavy_hitters(df, ["key", "blank"], 0.01), [("key", "just", 200)]
    )
