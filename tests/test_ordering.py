"""Test ordering operators across multiple range partitions against plain Python results."""

import random
import statistics
from itertools import accumulate, groupby, zip_longest

import pytest

from meterhouse.operators import ordering
from meterhouse.operators.keys import build_key_dimension
from meterhouse.operators.ordering import nulls_first, nulls_last
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows, inject_task_failures

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def pairs():
    """Return (group, value) pairs with distinct values. The null group spans several partitions."""
    rng = random.Random(3)
    groups = [None, None, None, None, "a", "b"]
    return [(rng.choice(groups), value) for value in rng.sample(range(9999), 801)]


@pytest.fixture
def table(spark, pairs):
    return create_literal_table(spark, pairs, "group string, value bigint")


def group_values(pairs):
    sorted_pairs = sorted(pairs, key=lambda pair: (pair[0] or "", pair[1]))
    return {
        group: [v for _, v in rows]
        for group, rows in groupby(sorted_pairs, lambda pair: pair[0])
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_dense_regardless_of_partitioning(table, pairs, partitions):
    values_df = table.select("value").repartition(partitions)
    numbered_df = ordering.with_dense_ids(values_df, nulls_last("value"), "id")
    assert numbered_df.rdd.getNumPartitions() >= min(partitions, 2)
    assert_same_rows(numbered_df, enumerate(sorted(value for _, value in pairs)))


def test_ids_are_stable_across_task_retries(spark):
    values_df = inject_task_failures(
        spark.range(5000, numPartitions=3).selectExpr("4999 - id AS value")
    )
    numbered_df = ordering.with_dense_ids(values_df, nulls_last("value"), "id")
    assert_same_rows(inject_task_failures(numbered_df), enumerate(range(5000)))


def test_duplicate_rows_span_partitions_and_get_unique_ids(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "id div 5000 AS value"
    )
    numbered_df = ordering.with_dense_ids(duplicates_df, nulls_last("value"), "id")
    assert max(numbered_df.rdd.glom().map(len).collect()) <= 2000
    assert sorted(row.id for row in numbered_df.collect()) == list(range(4000))


def test_keys_sort_by_code_point_with_nulls_last(spark):
    sorted_keys = ["", "M10", "M2", "m1", "Μ1", "\uffff", "😀", None]
    df = create_literal_table(
        spark, [(key,) for key in reversed(sorted_keys * 2)], "key string"
    )
    assert_same_rows(build_key_dimension([df], "key", "id"), enumerate(sorted_keys))


def test_numeric_keys_sort_numerically(spark):
    df = create_literal_table(spark, [(10,), (None,), (9,)], "key bigint")
    assert_same_rows(build_key_dimension([df], "key", "id"), enumerate([9, 10, None]))


def test_sort_rows_respects_null_and_category_order(spark):
    df = create_literal_table(
        spark, [("MED",), (None,), ("HIGH",), ("LOW",)], "level string"
    )

    def sort_levels(order):
        return [row.level for row in ordering.sort_rows(df, order).collect()]

    assert sort_levels(nulls_first("level")) == [None, "HIGH", "LOW", "MED"]
    assert sort_levels(nulls_last("level")) == ["HIGH", "LOW", "MED", None]
    categories = ["LOW", "MED", "HIGH"]
    assert sort_levels(ordering.category_order("level", categories)) == [
        *categories,
        None,
    ]


def test_running_totals_carry_across_partitions(table, pairs):
    expected = [
        (group, value, running_total, sum(values))
        for group, values in group_values(pairs).items()
        for value, running_total in zip(values, accumulate(values))
    ]
    totals_df = ordering.with_running_totals(
        table, ["group"], nulls_last("value"), ["value"]
    )
    assert_same_rows(totals_df, expected)


def test_medians_are_exact_for_odd_even_and_tied_groups(spark, pairs):
    rows = [
        *pairs,
        *(("even", v) for v in (1, 2, 5, 9)),
        *(("tied", v) for v in (1, 1, 1, 7)),
    ]
    df = create_literal_table(
        spark, [*rows, ("even", None)], "group string, value bigint"
    )
    expected = [
        (group, len(v), float(statistics.median(v)))
        for group, v in group_values(rows).items()
    ]
    assert_same_rows(ordering.exact_medians(df, ["group"], "value"), expected)


def test_lead_values_cross_partitions_but_not_groups(table, pairs):
    expected = [
        (group, value, next_value)
        for group, values in group_values(pairs).items()
        for value, next_value in zip_longest(values, values[1:])
    ]
    lead_df = ordering.with_lead_values(
        table, ["group"], nulls_last("value"), {"next": "value"}
    )
    assert_same_rows(lead_df, expected)


def test_renumbering_removes_gaps_across_blocks_and_negative_positions(spark, pairs):
    sparse_rows = [(group, (value - 5000) * 100) for group, value in pairs]
    df = create_literal_table(spark, sparse_rows, "group string, position bigint")
    expected = [
        (group, v, n)
        for group, values in group_values(sparse_rows).items()
        for n, v in enumerate(values)
    ]
    assert_same_rows(
        ordering.renumber_positions(df, ["group"], "position", "number"), expected
    )
