"""The shapes of the plans that decide what the largest table costs."""

import re
from datetime import date

import pytest

from meterhouse.plans import audits, energy, energy_sql, facts
from meterhouse.plans.staging import load_staged
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.delimited import read_export_file
from meterhouse.sources.layouts import CONSUMPTIONS
from tests.support import assert_matches_sql, get_physical_plan, settings, write_exports


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (?:hash|range|Single).*", plan)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "job",
    [energy.reading_intervals, energy.tariff_history, energy.monthly_prorated_energy],
    ids=lambda job: job.__name__,
)
def test_readings_without_a_hot_series_are_shuffled_once(spark, small_tables, job):
    plan = get_physical_plan(job(spark, small_tables))
    assert len(find_shuffles(plan)) == 1
    assert (
        "IsNotNull(measurement_date)" in re.search(r"PushedFilters: \[.*?\]", plan)[0]
    )
    assert "successor" not in plan


@pytest.mark.parametrize(
    "job",
    [energy.reading_intervals, energy.monthly_prorated_energy],
    ids=lambda job: job.__name__,
)
def test_more_readings_get_more_tasks_rather_than_larger_ones(spark, tmp_path, job):
    def most_tasks(meters: int) -> int:
        readings = [
            (
                str(meter),
                0,
                "m",
                "10",
                meter / month,
                date(2020, month, 9),
                "train",
                meter + month,
            )
            for meter in range(0, 12 * meters, 12)
            for month in (1, 4, 7)
        ]
        folder = write_exports(tmp_path / str(meters), raw_consumptions=readings)
        plan = get_physical_plan(job(spark, folder))
        return max(
            int(tasks) for tasks in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert most_tasks(5000) >= 4 * most_tasks(1000)


def test_months_do_not_depend_on_the_number_of_tasks(spark, awkward_tables):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        months = energy.monthly_prorated_energy(spark, awkward_tables)
        assert_matches_sql(months, awkward_tables, energy_sql.MONTHLY_PRORATED_ENERGY)


def test_a_hot_series_is_aggregated_before_its_window(spark, awkward_tables):
    assert "partial_min_by" in get_physical_plan(
        energy.reading_intervals(spark, awkward_tables)
    )


def test_an_audit_reads_only_the_columns_that_it_needs(spark, small_tables):
    scans = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(audits.audit_row_balance(spark, small_tables)),
    )
    assert "struct<bs_rate:string>" in scans
    assert not any("css_ms_hs_use" in scan for scan in scans)


def test_the_reading_fact_needs_one_shuffle_at_most(spark, small_tables):
    readings = load_staged(spark, small_tables, CONSUMPTIONS)
    accounts, meters, rates = Warehouse(spark).read_or_build(
        small_tables, ["accounts", "meters", "rates"]
    )
    assert (
        find_shuffles(
            get_physical_plan(facts.consumptions(readings, accounts, meters, rates))
        )
        == []
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        first_join = get_physical_plan(
            facts.consumptions(readings, accounts, meters, rates)
        ).split("Join")[1]
    assert re.match(r" \[coalesce\(acct_nbr[^\]]*ms_meter_nbr", first_join)


def test_file_positions_cost_no_join_where_they_are_not_used(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text(
        "|".join(map(CONSUMPTIONS.header, CONSUMPTIONS.types)) + "\n1|0|m|10|5|\n"
    )
    loaded = read_export_file(spark, str(path), CONSUMPTIONS)
    assert "Join" in get_physical_plan(loaded)
    assert "Join" not in get_physical_plan(loaded.drop("file_row"))
