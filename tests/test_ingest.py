"""Tests for ingesting delimited text files. The malformed lines are synthetic."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from meterhouse.errors import MissingColumnsError, MalformedValueError
from meterhouse.plans import ingest, ingest_sql
from meterhouse.sources.tables import StoredTable
from tests.support import assert_matches_sql, assert_same_rows, write_exports

HEADER = (
    "ACCT_NBR|SUCCESSOR|REQUEST_TYPE|COMPL_REQUEST_STATUS|REQUEST_DATE|COMPLETION_DATE"
)
VALID_LINE = "007|1||incompl|2023-1-5|"


def write_delivery(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def test_file_row_counts_rejected_lines_and_skips_empty_lines(spark, tmp_path):
    file_name = "Αθήνα north+south.csv"
    folder = write_delivery(
        tmp_path / "in", file_name, "\ufeff" + HEADER, "cut", "", VALID_LINE + "\r"
    )
    write_delivery(tmp_path / "in", "Records_1.csv", HEADER, VALID_LINE)
    ingest.ingest_request_files(spark, folder, str(tmp_path / "out"))
    stored_df = StoredTable(spark, tmp_path / "out" / "typed" / "requests").read()
    assert_same_rows(
        stored_df, [(file_name, 3, 1, "007", 1, "", False, date(2023, 1, 5), None)]
    )


@pytest.mark.parametrize(
    "lines, error, message",
    [
        (
            [HEADER.lower(), VALID_LINE],
            MissingColumnsError,
            "b.csv lacks ACCT_NBR,COMPLETION_DATE",
        ),
        (
            [HEADER, VALID_LINE, "cut", HEADER],
            MalformedValueError,
            "b.csv, line 2: field_count",
        ),
        (
            [HEADER, "1|x||done||"],
            MalformedValueError,
            "line 1: bad_value in SUCCESSOR",
        ),
    ],
)
def test_strict_mode_raises_on_first_error(spark, tmp_path, lines, error, message):
    folder = write_delivery(tmp_path / "in", "a.csv", HEADER, VALID_LINE)
    assert ingest.ingest_request_files(spark, folder, strict=True).count() == 1
    write_delivery(tmp_path / "in", "b.csv", *lines)
    with pytest.raises(error, match=message):
        ingest.ingest_request_files(spark, folder, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_text_file_validation_matches_sql_on_lines_table(spark, tmp_path, awkward_rows):
    lines_by_file = defaultdict(list)
    for name, _, dataset, text in sorted(awkward_rows["export_lines"]):
        lines_by_file[name, dataset].append(text)
    line_rows = []
    for (name, dataset), lines in lines_by_file.items():
        folder = write_delivery(tmp_path / "files", name, *lines)
        line_rows += [
            (name, line_number, dataset, text) for line_number, text in enumerate(lines)
        ]
    tables_dir = write_exports(tmp_path / "tables", export_lines=line_rows)

    assert_matches_sql(
        ingest.check_file_headers(spark, folder), tables_dir, ingest_sql.HEADER_REPORT
    )
    assert_matches_sql(
        ingest.ingest_theft_files(spark, folder), tables_dir, ingest_sql.TYPED_THEFTS
    )
    rejected_df = ingest.quarantine_bad_lines(spark, folder, str(tmp_path / "out"))
    assert_matches_sql(rejected_df, tables_dir, ingest_sql.BAD_LINES)

    rejected_counts = Counter(row.file_name for row in rejected_df.collect())
    expected = [
        (d, name, sum(map(bool, lines[1:])), rejected_counts[name])
        for (name, d), lines in lines_by_file.items()
    ]
    assert_same_rows(
        StoredTable(spark, tmp_path / "out/quarantine/file_counts").read(), expected
    )


def test_union_without_common_columns_returns_empty_arrays(spark, tmp_path):
    write_delivery(tmp_path, "thefts_1.csv", "A|B", "1|2")
    folder = write_delivery(tmp_path, "thefts_2.csv", "a")
    expected = [("thefts", "thefts_1.csv", 1, [], [])]
    assert_same_rows(ingest.union_common_columns(spark, folder), expected)


def test_nested_and_ambiguously_named_files_are_loaded_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in box"
    folder = write_delivery(input_dir, "requests_a.csv", HEADER, VALID_LINE)
    write_delivery(input_dir / "north", "requests_a.csv", HEADER, VALID_LINE)
    write_delivery(input_dir, "records_of_requests.csv", HEADER, VALID_LINE)
    write_delivery(input_dir / "requests", "cut.csv", "ACCT_NBR", "007")
    loaded_df = ingest.ingest_request_files(
        spark, folder, str(tmp_path / "out")
    ).select("file_name")
    expected_names = [
        "requests_a.csv",
        "north/requests_a.csv",
        "records_of_requests.csv",
    ]
    assert_same_rows(loaded_df, zip(expected_names))
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/requests_files"))
    assert_same_rows(quarantined_df.select("file_name"), [("requests/cut.csv",)])
    with pytest.raises(MissingColumnsError, match="requests/cut.csv"):
        ingest.ingest_request_files(spark, folder, strict=True)


def test_header_check_writes_no_output(spark, tmp_path, monkeypatch):
    folder = write_delivery(tmp_path, "office.csv", HEADER, VALID_LINE)
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.parquet")
    report_df = ingest.check_file_headers(spark, folder)
    assert_same_rows(report_df, [("requests", "office.csv", "", "", True)])
