"""Tests for republishing, partially rebuilding and diffing warehouses."""

from datetime import date

import pyarrow.dataset
import pytest

from meterhouse.plans import rebuilds
from meterhouse.plans.warehouse import FACTS, READING_FACT, TABLES, Warehouse
from meterhouse.sources.tables import StoredTable
from tests.support import assert_same_rows, get_physical_plan, write_exports, write_rows

DAY = date(2020, 1, 1)
READING = ("b", 0, "m", "10", float("nan"), DAY, "train", 0)
INITIAL_EXPORTS = {
    "raw_consumptions": [READING],
    "raw_representations": [("b", 0, "δ", None, "2020-1-1", None, "train")],
    "raw_rates": [("10", "day"), ("10", "night")],
}
UPDATED_EXPORTS = INITIAL_EXPORTS | {
    "raw_consumptions": [READING, ("a", 0, "m", "10", 5.0, DAY, "test", 0)]
}


@pytest.fixture
def stored(spark, tmp_path) -> str:
    """Build a Feather warehouse from the initial exports and return its path."""
    warehouse = Warehouse(spark, str(tmp_path / "old"), "feather")
    warehouse.build(write_exports(tmp_path / "in", **INITIAL_EXPORTS))
    return warehouse.folder


def test_republish_overwrites_previous_rows(spark, tmp_path, stored):
    report_df = rebuilds.republish_warehouse(
        spark, write_exports(tmp_path / "in", **UPDATED_EXPORTS), stored
    )
    stats_by_table = {row.table_name: tuple(row)[1:] for row in report_df.collect()}
    assert set(stats_by_table) == set(TABLES)
    assert stats_by_table["accounts"] == ("primary/accounts", 1, 0, 2, 1)
    assert stats_by_table[READING_FACT] == (f"intermediate/{READING_FACT}", 2, 1, 4, 4)
    for path, _, _, row_count, _ in stats_by_table.values():
        assert (
            pyarrow.dataset.dataset(f"{stored}/{path}", format="feather").count_rows()
            == row_count
        )


def test_large_republish_writes_readings_from_cache_and_unpersists(
    spark, tmp_path, stored, as_if_large, monkeypatch
):
    plans_by_path = {}
    original_replace = StoredTable.replace

    def spy_replace(table, rows, notes=None):
        plans_by_path[table.folder] = get_physical_plan(rows)
        return original_replace(table, rows, notes)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    report_df = rebuilds.republish_warehouse(
        spark, write_exports(tmp_path / "in", **UPDATED_EXPORTS), stored
    )
    stats_by_table = {row.table_name: tuple(row)[2:] for row in report_df.collect()}
    assert stats_by_table[READING_FACT] == (2, 1, 4, 4)
    assert "InMemoryTableScan" in plans_by_path[f"{stored}/intermediate/{READING_FACT}"]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_large_republish_shuffles_accounts_once_for_all_facts(
    spark, tmp_path, as_if_large, monkeypatch
):
    caches_by_table = {}
    original_replace = StoredTable.replace

    def spy_replace(table, rows, notes=None):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources = (leaves.apply(i) for i in range(leaves.size()))
        caches_by_table[table.folder.rpartition("/")[2]] = tuple(
            source.cacheBuilder() if source.nodeName() == "InMemoryRelation" else None
            for source in sources
            if "account_id" in source.output().toString()
        )
        return original_replace(table, rows, notes)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    report_df = rebuilds.republish_warehouse(
        spark, write_exports(tmp_path / "in", **UPDATED_EXPORTS)
    )
    assert {row.table_name: row.id_sum for row in report_df.collect()}[
        READING_FACT
    ] == 4
    ((shared_cache,),) = {caches_by_table[name] for name in FACTS}
    assert shared_cache is not None


def test_partial_rebuild_preserves_file_format(spark, tmp_path, stored):
    write_rows(tmp_path / "in" / "raw_rates.parquet", "raw_rates", [("10", "day")])
    report_df = rebuilds.rebuild_tables(
        spark, str(tmp_path / "in"), stored, f"rates,{READING_FACT}"
    )
    rows = report_df.collect()
    assert {row.file_format for row in rows} == {"feather"}
    expected = [
        (name, "rebuilt", "feather", 2, 1, 0) for name in ("rates", READING_FACT)
    ]
    assert_same_rows([row for row in rows if row.action != "kept"], expected)


def test_diff_ignores_surrogate_key_and_file_format_changes(spark, tmp_path, stored):
    new_warehouse = Warehouse(spark, str(tmp_path / "new"))
    new_warehouse.build(write_exports(tmp_path / "later", **UPDATED_EXPORTS))
    report_df = rebuilds.diff_warehouses(
        spark, stored, new_warehouse.folder, str(tmp_path / "diff")
    )
    expected = dict.fromkeys(TABLES, (0, 0, 0)) | {
        "accounts": (1, 0, 1),
        "meters": (1, 0, 0),
        "rates": (2, 0, 0),
        "suppliers": (1, 0, 0),
        READING_FACT: (2, 0, 2),
        "factored_representations": (1, 0, 0),
    }
    assert {name: tuple(counts) for name, *counts in report_df.collect()} == expected
    diff_df = spark.read.parquet(str(tmp_path / "diff" / "differences" / READING_FACT))
    added_df = diff_df.select("acct_nbr", "rate_name", "added_rows")
    assert_same_rows(added_df, [("a", "day", 1), ("a", "night", 1)])
