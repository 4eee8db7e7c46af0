"""Test incremental merges that are repeated, reordered or interrupted."""

from datetime import date

import pytest

from meterhouse.plans import appending, dimensions, increments, increments_sql
from meterhouse.plans.staging import load_staged
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.layouts import CONSUMPTIONS, DELIVERY_LAYOUTS
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable
from tests.support import assert_matches_sql, assert_same_rows, write_exports


def make_accounts_df(spark, *account_numbers):
    return create_literal_table(
        spark, [(number,) for number in account_numbers], "acct_nbr string"
    )


@pytest.fixture
def stores(spark, tmp_path):
    return StoredTable(spark, tmp_path / "newest"), StoredTable(
        spark, tmp_path / "rejects"
    )


@pytest.fixture
def lose_next_commit(monkeypatch):
    """Return a callable that makes writers fail after writing data files but before committing."""

    def fail_commit(*_):
        raise OSError("lost")

    return lambda: monkeypatch.setattr(
        "meterhouse.sources.files.create_text", fail_commit
    )


def test_merge_accounts_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, lose_next_commit
):
    table = StoredTable(spark, tmp_path)
    table.replace(dimensions.accounts(make_accounts_df(spark, "b", "d")))
    delivery_dfs = [
        make_accounts_df(spark, "d", None),
        make_accounts_df(spark, "a", "a"),
    ]

    lose_next_commit()
    with pytest.raises(OSError, match="lost"):
        increments.merge_accounts(table, delivery_dfs)
    assert_same_rows(table.read(), enumerate("bd"))

    monkeypatch.undo()
    expected = [(0, "b", False), (1, "d", False), (2, "a", True), (3, None, True)]
    for _ in range(2):
        assert_same_rows(increments.merge_accounts(table, delivery_dfs), expected)


def test_merge_readings_is_idempotent_and_order_independent(
    spark, awkward_tables, stores, monkeypatch, lose_next_commit
):
    readings_df = load_staged(spark, awkward_tables, CONSUMPTIONS)
    train_df = readings_df.filter("file_split = 'train'")
    rest_df = readings_df.filter("file_split != 'train'")
    committed_rows = increments.merge_readings(*stores, rest_df).collect()

    lose_next_commit()
    with pytest.raises(OSError, match="lost"):
        increments.merge_readings(*stores, train_df)
    assert_same_rows(stores[0].read(), committed_rows)

    monkeypatch.undo()
    for delivery_df in (train_df, rest_df):
        merged_df = increments.merge_readings(*stores, delivery_df)
        assert_matches_sql(merged_df, awkward_tables, increments_sql.LATEST_READINGS)
    missing_key_sql = """
        SELECT file_split, file_row FROM raw_consumptions
        WHERE coalesce(acct_nbr, '') = '' OR coalesce(ms_meter_nbr, '') = ''
            OR successor IS NULL OR measurement_date IS NULL
    """
    assert_matches_sql(
        stores[1].read().select("file_split", "file_row"),
        awkward_tables,
        missing_key_sql,
    )


def test_merge_rewrites_only_affected_year_partitions(spark, tmp_path, stores):
    rows = [
        ("1", 0, "m", "10", 5.0, date(year, 1, 1), "train", year)
        for year in (2020, 2021)
    ]
    folder = write_exports(tmp_path / "exports", raw_consumptions=rows)
    readings_df = load_staged(spark, folder, CONSUMPTIONS)
    existing_files = increments.merge_readings(
        *stores, readings_df.filter("year(date) = 2020")
    ).inputFiles()
    merged_df = increments.merge_readings(
        *stores, readings_df.filter("year(date) = 2021")
    )
    assert merged_df.count() == 2
    assert set(existing_files) < set(merged_df.inputFiles())


def test_each_delivered_file_is_appended_exactly_once(spark, tmp_path, monkeypatch):
    exports = write_exports(tmp_path / "exports", raw_tests=[("known", 0, None)])
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_file(file_name, account):
        header = "|".join(map(CONSUMPTIONS.header, CONSUMPTIONS.types))
        (inbox / file_name).write_text(f"{header}\n{account}|0|meter|10|5|2023-1-1\n")
        output = str(tmp_path / "warehouse")
        fact_df = appending.append_delivered_readings(
            spark, exports, output, str(inbox)
        )
        return sorted(row.account_id for row in fact_df.collect())

    assert ingest_file("north.csv", "new") == [1]
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr("meterhouse.plans.appending._repeated")
        ingest_file("south.csv", "known")
    assert ingest_file("south.csv", "known") == [0, 1]
    assert ingest_file("north.csv", "another") == [0, 1, 2]


def test_redelivered_file_appends_only_new_or_corrected_lines(spark, tmp_path):
    exports = write_exports(tmp_path / "exports")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_file(*energy_values):
        lines = ["|".join(map(CONSUMPTIONS.header, CONSUMPTIONS.types))]
        lines += [f"1|0|meter|10|{energy}|2023-1-1" for energy in energy_values]
        (inbox / "north.csv").write_text("\n".join(lines))
        fact_df = appending.append_delivered_readings(
            spark, exports, str(tmp_path / "out"), str(inbox)
        )
        return sorted(row.energy for row in fact_df.collect())

    assert ingest_file("5", "5", "6", "7,5") == [5, 5, 6]
    assert ingest_file("5", "5", "6", "7.5", "6") == [5, 5, 6, 6, 7.5]


def test_full_delivery_appends_to_all_tables_idempotently(spark, tmp_path):
    lines_by_dataset = {
        "consumptions": ["b|0|m2|20|5|2023-1-1", "a|0|m1|10|bad|2023-1-1"],
        "records": ["k|0|LOW|8|1|9|0|1.5|2.5", "a|0|LOW|8|2|9|0||"],
        "representations": ["a|0|Π|δ|2023-1-1|", "a|0||ε|2023-1-1|"],
        "requests": ["c|0||compl|2023-1-1|"],
        "thefts": [
            "k|0|1/2/23||2023-2-1|9|place|",
            "k|0|1/2/23||2023-2-1|9|other|method",
        ],
    }
    lines = [
        (f"{layout.name}.csv", line_no, layout.name, text)
        for layout in DELIVERY_LAYOUTS
        for line_no, text in enumerate(
            ["|".join(map(layout.header, layout.types)), *lines_by_dataset[layout.name]]
        )
    ]
    exports = write_exports(
        tmp_path / "exports",
        raw_records=[("k", 0, "LOW", 8.0, "1", "9", 0, 1.5, 2.5, "train")],
        raw_rates=[("20", "twice"), ("20", "listed")],
        export_lines=lines,
    )
    expected = [
        *[
            ("accounts", 1, 4, 6),
            ("meters", 0, 1, 0),
            ("methods", 0, 1, 0),
            ("places", 0, 2, 1),
        ],
        *[
            ("powers", 1, 2, 1),
            ("rates", 0, 2, 1),
            ("suppliers", 0, 3, 3),
            ("uses", 1, 1, 0),
        ],
        *[("factored_consumptions", 0, 2, 5), ("factored_powerthefts", 0, 1, 0)],
        *[("factored_records", 1, 3, 2), ("factored_locations", 1, 2, 1)],
        *[("factored_representations", 0, 1, 2), ("factored_requests", 0, 1, 3)],
        ("tests", 0, 0, 0),
    ]
    output = str(tmp_path / "out")
    assert_same_rows(appending.append_delivery(spark, exports, output), expected)
    expected_on_rerun = [
        (name, row_count, row_count, ids) for name, _, row_count, ids in expected
    ]
    assert_same_rows(
        appending.append_delivery(spark, exports, output), expected_on_rerun
    )
    assert_same_rows(Warehouse(spark, output).read("accounts"), enumerate("kabc"))
    assert (
        spark.read.parquet(f"{output}/quarantine/lines").first().bad_column
        == "CSS_MS_HS_USE"
    )
