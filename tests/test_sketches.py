"""Tests that compare approximate aggregations with exact results."""

from collections import defaultdict

import numpy as np
import pytest

from meterhouse.plans import sketches, sketches_sql
from meterhouse.plans.selections_sql import SELECTION_CTES
from tests.support import run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2:] for row in run_sql(tables, sketches_sql.EXACT_ACTIVE_METERS)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in sketches.approx_active_meters(spark, tables).collect()
    }
    assert estimated == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    _, readings = run_sql(
        tables, f"{SELECTION_CTES} SELECT rate, year(date), energy FROM usable"
    )
    for *key, energy in readings:
        groups[tuple(key)].append(energy)
    rows = sketches.approx_energy_quantiles(spark, tables).collect()
    assert {row[:2]: row.reading_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        values = np.array(groups[row[:2]])
        for percentile in sketches.PERCENTILES:
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (values < estimate).mean() <= percentile / 100 + 0.005
            assert (values <= estimate).mean() >= percentile / 100 - 0.005
