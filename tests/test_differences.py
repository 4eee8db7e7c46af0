"""Test fact table diffs between builds whose surrogate keys are mapped to shared IDs."""

from collections import Counter
from datetime import date

import pytest

from meterhouse.operators.skew import PIECE
from meterhouse.plans.differences import Members, diff_fact_table
from meterhouse.plans.publishing import decode_readings
from meterhouse.plans.warehouse import READING_FACT, TABLES, Warehouse
from meterhouse.sources.literals import create_literal_table
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    spy_on_sampling,
    get_physical_plan,
    settings,
    write_exports,
)

DAY, NAN = date(2020, 1, 1), float("nan")


@pytest.fixture(scope="module")
def builds(spark, tmp_path_factory) -> list[Warehouse]:
    """Two builds with shifted, removed and duplicated IDs, null keys and a hot meter key each."""
    common = [(None, None, None, None), ("", "m", "10", NAN), ("z", "m", "11", 1.0)]
    old = [
        *common,
        ("gone", "n", "10", 1.0),
        ("a", "m", "10", 0.0),
        *[("z", "o", "10", 2.0)] * 90,
    ]
    new = [
        *common,
        ("z", "o", "10", 2.0),
        ("a", "m", "10", -0.0),
        *[("", "m", "10", NAN)] * 90,
    ]
    new += [(f"b{number}", "m", "12", 3.0) for number in range(200)]
    rates_per_build = [
        [("10", "day"), ("11", "night")],
        [("10", "day"), ("10", "day"), ("11", "late")],
    ]

    def build_warehouse(readings: list[tuple], rates: list[tuple]) -> Warehouse:
        rows = [
            (key, 0, *rest, DAY, "train", file_row)
            for file_row, (key, *rest) in enumerate(readings)
        ]
        folder = tmp_path_factory.mktemp("exports")
        warehouse = Warehouse(spark)
        warehouse.build(
            write_exports(folder, raw_consumptions=rows, raw_rates=rates),
            [READING_FACT],
        )
        return warehouse

    return list(map(build_warehouse, [old, new], rates_per_build))


@pytest.fixture(scope="module")
def members(builds) -> dict[str, Members]:
    dimension_names = TABLES[READING_FACT].dimensions
    return {
        name: Members.match(*(build.read(name) for build in builds))
        for name in dimension_names
    }


def comparable(row: tuple) -> tuple:
    return tuple("NaN" if value != value else value for value in row)


@pytest.mark.parametrize("routes", [{}, LARGE_TABLE_SETTINGS], ids=["small", "large"])
def test_diff_matches_diff_of_decoded_rows(spark, builds, members, routes):
    decoded_dfs = [decode_readings(build) for build in builds]
    old_counts, new_counts = (
        Counter(map(comparable, df.collect())) for df in decoded_dfs
    )
    expected = [(*row, count, 0) for row, count in (old_counts - new_counts).items()]
    expected += [(*row, 0, count) for row, count in (new_counts - old_counts).items()]
    with settings(spark, routes):
        diff_df = diff_fact_table(*builds, READING_FACT, members)
        rows = diff_df.select(
            *decoded_dfs[0].columns, "removed_rows", "added_rows"
        ).collect()
    assert_same_rows(map(comparable, rows), expected)


def test_rows_are_compared_before_decoding(builds, members):
    plan = get_physical_plan(diff_fact_table(*builds, READING_FACT, members))
    plan_nodes = [
        line
        for line in plan.splitlines()
        if "Aggregate" in line or "Exchange hash" in line
    ]
    assert sum("Exchange" in node for node in plan_nodes) == 1
    assert not any("acct_nbr" in node or "rate_name" in node for node in plan_nodes)


def test_all_joins_are_salted_using_one_sample_per_build(
    spark, builds, members, as_if_large, monkeypatch
):
    sampled_dfs = spy_on_sampling(spark, monkeypatch)
    plan = get_physical_plan(diff_fact_table(*builds, READING_FACT, members))
    fact_files = [set(build.read(READING_FACT).inputFiles()) for build in builds]
    assert [set(df.inputFiles()) for df in sampled_dfs] == fact_files
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all(PIECE in join for join in joins)


def test_id_missing_from_dimension_maps_to_null(spark, members):
    ids_df = create_literal_table(
        spark, [(-1,), (63,), (9999,), (None,)], "meter_id bigint"
    )
    for map_to_shared_ids in (members["meters"].share_old, members["meters"].share_new):
        assert_same_rows(map_to_shared_ids(ids_df, "meter_id", ids_df), [(None,)] * 4)
