"""End-to-end tests for the warehouse build."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from meterhouse.errors import MissingInputError, StaleTableError, MalformedValueError
from meterhouse.plans import (
    audits,
    audits_sql,
    facts,
    publishing,
    warehouse,
    warehouse_sql,
)
from meterhouse.plans.staging import Rules
from meterhouse.plans.warehouse import (
    DIMENSIONS,
    FACTS,
    READING_FACT,
    TABLES,
    Warehouse,
)
from meterhouse.sources import layouts
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable
from tests.support import (
    TABLE_TYPES,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    write_exports,
    write_rows,
)


def assert_all_tables_match_sql(dwh: Warehouse, input_dir: str):
    for name in TABLES:
        assert_matches_sql(
            dwh.read(name), input_dir, f"{warehouse_sql.WAREHOUSE_CTES} FROM {name}"
        )


def get_actions_by_table(summary_df):
    return {row.table_name: row.action for row in summary_df.collect()}


@pytest.fixture(scope="module")
def export_files(tmp_path_factory, small_tables) -> Path:
    """Write the small tables as the 14 pipe-delimited export files."""
    export_dir = tmp_path_factory.mktemp("files")
    for layout in layouts.ALL_LAYOUTS:
        for split, filename in layout.files.items():
            query = f"SELECT {', '.join(layout.types)} FROM {layout.table}"
            query += f" WHERE file_split = '{split}'" if split else ""
            with open(export_dir / filename, "w", encoding="utf-8", newline="") as file:
                writer = csv.writer(file, delimiter="|", lineterminator="\n")
                writer.writerow(map(layout.header, layout.types))
                writer.writerows(run_sql(small_tables, query)[1])
    return export_dir


@pytest.fixture
def as_exported(tmp_path, small_tables) -> str:
    """Write the small tables with null strings as '' where the exports cannot distinguish them."""
    tables = {}
    for layout in layouts.ALL_LAYOUTS:
        coalesced_types = [] if layout.blank_is_null else ["string"]
        column_types = layout.table_types.items()
        columns = [
            f"coalesce({name}, '')" if dtype in coalesced_types else name
            for name, dtype in column_types
        ]
        query = f"SELECT {', '.join(columns)} FROM {layout.table}"
        _, tables[layout.table] = run_sql(small_tables, query)
    return write_exports(tmp_path, **tables)


def test_feather_build_from_delimited_files_matches_sql(
    spark, export_files, small_tables, as_exported
):
    position_query = "SELECT count(*) FROM raw_requests WHERE file_split = 'train' AND file_row < 1806225"
    [(position,)] = run_sql(small_tables, position_query)[1]
    [repair] = Rules().request_repairs
    rules = Rules(request_repairs=(replace(repair, file_row=position),))

    dwh = Warehouse(spark, file_format="feather")
    dwh.build(str(export_files), rules=rules)
    assert len(list(export_files.iterdir())) == 14
    assert_all_tables_match_sql(dwh, as_exported)


def test_rebuild_overwrites_previous_build(
    spark, tmp_path, awkward_tables, small_tables
):
    warehouse.build_warehouse(spark, small_tables, str(tmp_path))
    summary_df = warehouse.build_warehouse(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(summary_df, awkward_tables, warehouse_sql.WAREHOUSE_SUMMARY)
    assert_all_tables_match_sql(Warehouse(spark, str(tmp_path)), awkward_tables)
    table_dirs = {(path.parent.name, path.name) for path in tmp_path.glob("*/[!_]*")}
    assert table_dirs == {(table.layer, name) for name, table in TABLES.items()}


@pytest.mark.parametrize("name", ["tests", "factored_locations"])
def test_ordered_tables_are_sorted_across_part_files(
    spark, as_if_large, awkward_tables, name
):
    parts = sorted(warehouse.build_table(spark, awkward_tables, name).inputFiles())
    ids = [
        row.account_id for part in parts for row in spark.read.parquet(part).collect()
    ]
    assert len(parts) > 1
    assert ids == sorted(ids)


def test_invalid_input_fails_build_before_writing(spark, tmp_path, awkward_tables):
    output_dir = tmp_path / "warehouse"
    with pytest.raises(MissingInputError):
        warehouse.build_warehouse(spark, str(tmp_path), str(output_dir))
    with pytest.raises(MalformedValueError):
        warehouse.build_warehouse(
            spark, awkward_tables, str(output_dir), Rules(strict=True)
        )
    assert not output_dir.exists()


def test_strict_table_build_validates_only_its_own_export(spark, tmp_path):
    input_dir = write_exports(
        tmp_path,
        raw_thefts=[("1", 0, "5/6/14", None, None, 1.0, "place", "method")],
        raw_requests=[("2", 0, "discon", "pending", None, None, "train", 0)],
    )
    assert (
        warehouse.fact_thefts(spark, input_dir, rules=Rules(strict=True)).count() == 1
    )
    with pytest.raises(MalformedValueError, match="pending"):
        warehouse.fact_requests(spark, input_dir, rules=Rules(strict=True))


def test_consumption_files_are_not_copied_when_row_numbers_are_unused(
    spark, export_files
):
    readings_df = (
        Warehouse(spark)
        .build(str(export_files), ["meters"])
        .staged[layouts.CONSUMPTIONS]
    )
    source_files = {Path(path).name for path in readings_df.inputFiles()}
    assert source_files == set(layouts.CONSUMPTIONS.files.values())

    numbered_build = Warehouse(spark).build(
        str(export_files), ["meters"], all_positions=True
    )
    assert "file_row" in numbered_build.staged[layouts.CONSUMPTIONS].columns


def test_resume_builds_only_missing_or_stale_tables(
    spark, tmp_path, awkward_rows, monkeypatch
):
    input_dir = write_exports(tmp_path / "exports", **awkward_rows)
    output_dir = str(tmp_path / "out")

    def build_failing_fact(*inputs, keys):
        fact_df = facts.consumptions(*inputs, keys=keys).repartition(4, "account_id")
        return fact_df.filter("account_id != 9 OR isnull(raise_error('lost'))")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setitem(
            TABLES,
            READING_FACT,
            replace(TABLES[READING_FACT], build=build_failing_fact),
        )
        Warehouse(spark, output_dir).build(input_dir, [*DIMENSIONS, READING_FACT])

    first_commits = Warehouse(spark, output_dir).commits()
    second_run = get_actions_by_table(
        warehouse.resume_warehouse_build(spark, input_dir, output_dir)
    )
    assert second_run == dict.fromkeys(DIMENSIONS, "kept") | dict.fromkeys(
        FACTS, "built"
    )
    dwh = Warehouse(spark, output_dir)
    assert_all_tables_match_sql(dwh, input_dir)
    assert {name: dwh.table(name).current() for name in DIMENSIONS} == first_commits

    third_run = get_actions_by_table(
        warehouse.resume_warehouse_build(spark, input_dir, output_dir)
    )
    assert third_run == dict.fromkeys(TABLES, "kept")

    write_rows(Path(input_dir, "raw_uses.parquet"), "raw_uses", [("9", "Renamed")])
    fourth_run = get_actions_by_table(
        warehouse.resume_warehouse_build(spark, input_dir, output_dir)
    )
    assert fourth_run == third_run | {"uses": "built", "factored_records": "built"}


def test_facts_reuse_dimensions_and_become_stale_on_dimension_rebuild(
    spark, tmp_path, awkward_tables
):
    dwh = Warehouse(spark, str(tmp_path))
    dwh.build(awkward_tables, ["tests"])
    assert dwh.build(awkward_tables, ["factored_requests"]).kept == ["accounts"]
    assert dwh.read("tests").count() > 0

    dwh.build(awkward_tables, ["accounts"])
    with pytest.raises(StaleTableError):
        dwh.read("tests")
    assert dwh.build(awkward_tables, ["tests"], resume=True).kept == ["accounts"]
    assert_matches_sql(dwh.read("tests"), awkward_tables, warehouse_sql.FACT_TESTS)


def test_audited_build_writes_profile_and_findings(spark, tmp_path, awkward_tables):
    checks_df = audits.build_warehouse_audited(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(checks_df, awkward_tables, audits_sql.FINDING_COUNTS)
    for check in checks_df.collect():
        findings_df = StoredTable(spark, tmp_path / "audit" / check.check_name).read()
        assert findings_df.count() == check.findings > 0

    profile_df = StoredTable(spark, tmp_path / "audit" / "profile").read()
    row_counts_df = profile_df.select("stage", "table_name", "row_count").distinct()
    tables_per_stage = [("loaded", 10), ("cleaned", 10), ("dimension", 8), ("fact", 7)]
    assert_same_rows(row_counts_df.groupBy("stage").count(), tables_per_stage)
    counts_query = (
        f"SELECT table_name, row_count FROM ({warehouse_sql.WAREHOUSE_SUMMARY})"
    )
    built_counts_df = row_counts_df.filter("stage IN ('dimension', 'fact')").drop(
        "stage"
    )
    assert_matches_sql(built_counts_df, awkward_tables, counts_query)


def test_storage_footprint_matches_actual_file_sizes(
    spark, tmp_path, small_tables, export_files
):
    report = publishing.storage_footprint(spark, small_tables, str(tmp_path)).collect()
    rows_by_table = {row.table_name: row for row in report}
    assert set(rows_by_table) == {*TABLES, "(all)"}

    def sum_file_sizes(paths):
        return sum(path.stat().st_size for path in paths)

    assert rows_by_table["(all)"].export_bytes == sum_file_sizes(export_files.iterdir())
    fact_row = rows_by_table[READING_FACT]
    assert fact_row.export_bytes == sum_file_sizes(export_files.glob("Consumptions_*"))
    assert fact_row.stored_bytes == sum_file_sizes(
        tmp_path.glob(f"*/{READING_FACT}/part-*")
    )
    assert fact_row.saved_share == pytest.approx(
        1 - fact_row.stored_bytes / fact_row.export_bytes
    )
    assert fact_row.saved_share > 0.5


def test_same_size_change_to_any_part_file_rebuilds_dimension(spark, tmp_path):
    for table in TABLE_TYPES.keys() - {"raw_tests"}:
        write_rows(tmp_path / "in" / f"{table}.parquet", table, [])
    for part, account in [(0, "1"), (1, "2"), (2, "3"), (0, "4"), (1, "5"), (2, "6")]:
        path = tmp_path / "in" / "raw_tests.parquet" / f"{part}.parquet"
        write_rows(path, "raw_tests", [(account, 0, None)])
        if account > "2":
            build = Warehouse(spark, str(tmp_path / "out")).build(
                str(tmp_path / "in"), ["tests"]
            )
            assert build.kept == []
    assert_same_rows(build.stored["accounts"], enumerate("456"))


def test_fact_build_fails_on_unmatched_dimension_key(spark):
    tests_df = create_literal_table(
        spark, [("new", 0)], "acct_nbr string, successor bigint"
    )
    accounts_df = create_literal_table(
        spark, [(0, "old")], "account_id bigint, acct_nbr string"
    )
    with pytest.raises(Exception, match="a key has no account_id"):
        facts.tests(tests_df, accounts_df).collect()


def test_id_sums_are_exact_beyond_64_bits(spark):
    tables = {
        "tests": create_literal_table(spark, [(2**63 - 1,)] * 3, "account_id bigint")
    }
    assert warehouse.compute_table_stats(spark, tables).first().id_sum == 3 * (
        2**63 - 1
    )
    assert warehouse.summarize_tables(spark, tables).first().id_sum is None


def test_checksum_detects_cell_changes_without_json_serialization(spark):
    def compute_checksum(
        *rows, schema="one string, other string, number bigint, energy double"
    ):
        checksum_df = warehouse.checksum(create_literal_table(spark, rows, schema))
        assert "json" not in get_physical_plan(checksum_df).lower()
        return checksum_df.first()[0]

    row, null_row = ("a", None, 1, 0.0), (None,) * 4
    changed_rows = [
        (None, "a", 1, 0.0),
        ("a", "", 1, 0.0),
        ("", "a", 1, 0.0),
        ("a", None, 2, 0.0),
    ]
    changed_rows += [("a", None, 1, energy) for energy in (-0.0, float("nan"), None)]
    checksums = [
        compute_checksum(),
        compute_checksum(row, row),
        *map(compute_checksum, [row, null_row, *changed_rows]),
    ]
    checksums.append(
        compute_checksum(
            row, schema="other string, one string, number bigint, energy double"
        )
    )
    assert len(set(checksums)) == len(checksums)
    assert compute_checksum(row, null_row) == compute_checksum(null_row, row)


def test_table_is_reused_only_if_corrected_export_is_unchanged(spark, empty_tables):
    dwh = Warehouse(spark)

    def resume_build(description):
        rates_df = create_literal_table(
            spark, [("10", description)], "bs_rate string, description string"
        )
        corrected = {layouts.RATES: rates_df}
        return dwh.build(empty_tables, ["rates"], resume=True, corrected=corrected).kept

    assert [resume_build("day"), resume_build("day"), resume_build("dry")] == [
        [],
        ["rates"],
        [],
    ]
