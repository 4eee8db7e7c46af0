"""Test period operators against a brute-force lookup for each day."""

import random
from datetime import date, timedelta

import pytest

from meterhouse.operators.periods import flatten_periods, period_join
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows

PERIOD_SCHEMA = "key int, label string, startdate date, enddate date"


def test_older_period_resumes_when_newer_period_ends(spark):
    days = [date(2020, 1, day) for day in (1, 5, 9, 12)]
    nested = [
        (1, "old", days[0], None),
        (1, "b", days[1], days[3]),
        (1, "a", days[1], days[2]),
    ]
    empty = [(1, "backwards", days[2], days[1]), (1, "no days", days[2], days[2])]
    flattened_df = flatten_periods(
        create_literal_table(spark, nested + empty, PERIOD_SCHEMA), ["key"], "label"
    )
    expected = zip([1] * 4, ["old", "a", "b", "old"], days, [*days[1:], None])
    assert_same_rows(flattened_df, expected)


@pytest.mark.parametrize("step_days", [10, 200], ids=["few years", "many years"])
def test_period_join_matches_active_period_with_latest_start(
    spark, as_if_large, step_days
):
    rng = random.Random(step_days)
    days = [date(1960, 1, 1) + timedelta(step_days * i) for i in range(120)]
    keys = [0] * 150 + list(range(1, 12)) * 3
    periods = [
        (k, rng.choice("abc"), rng.choice(days), rng.choice([None, *days]))
        for k in keys
    ]
    probe_rows = [(key, day) for key in range(13) for day in days]

    def get_expected_label(key, day):
        active = [
            p
            for p in periods
            if p[0] == key and p[2] <= day and (not p[3] or day < p[3])
        ]
        return (
            min(active, key=lambda p: (-p[2].toordinal(), p[1]))[1] if active else None
        )

    flattened_df = flatten_periods(
        create_literal_table(spark, periods, PERIOD_SCHEMA), ["key"], "label"
    )
    probe_df = create_literal_table(
        spark, [*probe_rows, (0, None)], "key int, day date"
    )
    joined_df = period_join(probe_df, flattened_df, ["key"], "day", "left").select(
        "key", "day", "label"
    )
    assert_same_rows(
        joined_df,
        [(0, None, None), *((k, d, get_expected_label(k, d)) for k, d in probe_rows)],
    )
