"""Test radius searches in dense areas against an all-pairs comparison."""

import random

import pytest

from meterhouse.operators.proximity import SiteIndex, as_sites
from meterhouse.plans import geography, geography_sql
from meterhouse.sources.literals import create_literal_table
from tests.support import (
    assert_same_rows,
    run_sql,
    run_cases_concurrently,
    write_exports,
)

SQL_BY_JOB = {
    geography.nearby_thefts: geography_sql.NEARBY_THEFTS,
    geography.theft_clusters: geography_sql.THEFT_CLUSTERS,
    geography.theft_risk_spread: geography_sql.THEFT_RISK_SPREAD,
}


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Exports for a town with a dense block, 100 co-located accounts and a sparse line of farms."""
    rng = random.Random(5)
    town = [(rng.gauss(23.7, 0.006), rng.gauss(38, 0.006)) for _ in range(250)]
    block = [(rng.gauss(23.702, 0.0003), rng.gauss(38.001, 0.0003)) for _ in range(150)]
    farms = [(23.8, 38 + 0.002 * number) for number in range(80)]
    positions = [*town, *block, *[(23.699, 37.999)] * 100, *farms]
    accounts = [f"{number:04d}" for number in rng.sample(range(9999), len(positions))]
    records = [
        (a, 0, "LOW", 8.0, "01", "1", 0, *xy, "train")
        for a, xy in zip(accounts, positions)
    ]
    thefts = [
        (a, 0, None, None, None, None, None, None)
        for a in accounts
        if rng.random() < 0.6
    ]
    return write_exports(
        tmp_path_factory.mktemp("crowded"), raw_records=records, raw_thefts=thefts
    )


@pytest.fixture(scope="module")
def results(spark, crowded_tables):
    def run_job(job):
        return job(spark, crowded_tables, sites_per_cell=48).collect()

    return run_cases_concurrently(run_job, SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_bounding_box_optimization_matches_reference_sql(crowded_tables, results, job):
    assert_same_rows(results[job].result(), run_sql(crowded_tables, SQL_BY_JOB[job])[1])


def test_dense_cluster_is_linked_by_bounding_box_instead_of_pairwise(spark):
    rng = random.Random(1)
    points = [
        (23.7 + rng.random() / 2000, 38 + rng.random() / 2000) for _ in range(2000)
    ]
    sites_df = as_sites(
        create_literal_table(spark, points, "x double, y double"), "x", "y"
    )
    # The cluster spans two grid cells, and both must be classified as dense.
    index = SiteIndex(sites_df, radius_m=500, sites_per_cell=100)
    assert index.links(sites_df).count() <= 8 * len(points)


def test_rejects_radius_too_small_for_grid(spark):
    with pytest.raises(ValueError, match="too small"):
        SiteIndex(spark.range(1), radius_m=5)
