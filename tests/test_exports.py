"""Test loading exports from delimited files. The malformed files are synthetic."""

import os
from datetime import date

import pytest

from meterhouse.errors import (
    MissingColumnsError,
    MissingInputError,
    MalformedValueError,
)
from meterhouse.sources import layouts
from meterhouse.sources.delimited import (
    read_delimited,
    read_export_file,
    with_file_positions,
)
from meterhouse.sources.exports import fingerprint_export, load_export
from tests.support import assert_same_rows, settings

READINGS_HEADER = (
    "MEASUREMENT_DATE|REMARKS|BS_RATE|ACCT_NBR|SUCCESSOR|MS_METER_NBR|CSS_MS_HS_USE"
)


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_columns_resolve_by_name_and_codes_remain_strings(spark, tmp_path):
    write(
        tmp_path / "Consumptions_TRAIN.csv",
        READINGS_HEADER,
        '2014-3-4|x|01| 007|1|"a|""b"|2.5',
    )
    header = "ACCT_NBR|SUCCESSOR|MS_METER_NBR|BS_RATE|CSS_MS_HS_USE|MEASUREMENT_DATE"
    write(
        tmp_path / "Consumptions_TEST.csv", "\ufeff" + header + "\r", "", '||""|NA||\r'
    )
    expected = [
        (" 007", 1, 'a|"b', "01", 2.5, date(2014, 3, 4), "train", 0),
        ("", None, "", "NA", None, None, "test", 0),
    ]
    assert_same_rows(load_export(spark, tmp_path, layouts.CONSUMPTIONS), expected)


def test_thefts_load_with_greek_headers_and_blanks_as_null(spark, tmp_path):
    header = "|".join(map(layouts.THEFTS.header, layouts.THEFTS.types))
    write(
        tmp_path / "PowerThefts_TRAIN.csv", header, "1|NA|5/6/14||NULL|NaN|ΑΓΝΩΣΤΟ|N/A"
    )
    thefts_df = load_export(spark, tmp_path, layouts.THEFTS, strict=True)
    assert_same_rows(
        thefts_df, [("1", None, "5/6/14", None, None, None, "ΑΓΝΩΣΤΟ", None)]
    )


def test_malformed_value_becomes_null_or_raises_in_strict_mode(spark, tmp_path):
    path = write(tmp_path / "readings.csv", READINGS_HEADER, "1199-11-22||01|7|1|m|2.5")
    readings_df = read_export_file(spark, path, layouts.CONSUMPTIONS)
    assert_same_rows(readings_df, [("7", 1, "m", "01", 2.5, None, 0)])
    with pytest.raises(MalformedValueError, match="measurement_date '1199-11-22'"):
        read_export_file(spark, path, layouts.CONSUMPTIONS, strict=True)


@pytest.mark.parametrize("line", ["2020-1-1||01", "2020-1-1||01|7|1|m|2.5|surplus"])
def test_line_with_wrong_field_count_is_kept_or_raises_in_strict_mode(
    spark, tmp_path, line
):
    path = write(tmp_path / "readings.csv", READINGS_HEADER, line)
    assert read_export_file(spark, path, layouts.CONSUMPTIONS).first().bs_rate == "01"
    with pytest.raises(MalformedValueError, match="a line without 7 fields"):
        read_export_file(spark, path, layouts.CONSUMPTIONS, strict=True)


def test_missing_file_or_column_raises(spark, tmp_path):
    write(tmp_path / "Records_TEST.csv", "ACCT_NBR")
    with pytest.raises(MissingInputError, match="Records_TRAIN.csv"):
        load_export(spark, tmp_path, layouts.RECORDS)
    write(tmp_path / "BS_RATE.csv", "BS_RATE|description")
    with pytest.raises(MissingColumnsError, match="lacks DESCRIPTION"):
        load_export(spark, tmp_path, layouts.RATES)
    unscored_df = spark.sql("SELECT '1' AS acct_nbr, 0 AS successor")
    unscored_df.write.parquet(str(tmp_path / "raw_tests.parquet"))
    with pytest.raises(MissingColumnsError, match="lacks prediction"):
        load_export(spark, tmp_path, layouts.TESTS)


def test_fingerprint_tracks_part_files_and_ignores_directory_mtime(spark, tmp_path):
    parts_dir = tmp_path / "BS_RATE.csv"
    parts_dir.mkdir()
    write(parts_dir / "1.csv", "BS_RATE|DESCRIPTION")
    initial_fingerprint = fingerprint_export(spark, tmp_path, layouts.RATES)
    os.utime(parts_dir, (0, 0))
    assert fingerprint_export(spark, tmp_path, layouts.RATES) == initial_fingerprint
    write(parts_dir / "2.csv", "BS_RATE|DESCRIPTION")
    assert fingerprint_export(spark, tmp_path, layouts.RATES) != initial_fingerprint


@pytest.mark.parametrize("per_file", [False, True])
def test_row_positions_follow_file_order_across_input_splits(spark, tmp_path, per_file):
    write(tmp_path / "a.csv", "n", *map(str, range(3000)))
    write(tmp_path / "b.csv", "n", *map(str, range(3000, 5000)))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        df = read_delimited(spark, [tmp_path])
        assert df.rdd.getNumPartitions() > 5
        numbered_rows = with_file_positions(df, "position", per_file).collect()
    assert_same_rows(
        numbered_rows, [(str(n), n % 3000 if per_file else n) for n in range(5000)]
    )
