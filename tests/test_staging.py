"""Tests for staging repairs and their options. The typos in the test data are synthetic."""

from datetime import date

import pytest

from meterhouse.errors import MalformedValueError
from meterhouse.plans import staging
from meterhouse.plans.staging import CellRepair, Rules
from tests.support import assert_same_rows, write_exports

STRICT_RULES = Rules(strict=True)


def theft(detection_date, confirmation_date):
    return ("1", 0, detection_date, confirmation_date, None, None, None, None)


def make_request(status, split, file_row):
    return ("1", 0, "", status, None, None, split, file_row)


@pytest.mark.parametrize(
    "rules, filled",
    [
        (Rules(), date(2085, 9, 1)),
        (Rules(theft_date_filler="1-1-1985"), date(1985, 1, 1)),
        (Rules(theft_date_filler=None), None),
    ],
)
def test_fills_only_null_theft_dates(spark, tmp_path, rules, filled):
    input_dir = write_exports(tmp_path, raw_thefts=[theft(None, "")])
    row = staging.clean_thefts(spark, input_dir, rules).first()
    assert (row.date, row.confirmdate) == (filled, None)


def test_repairs_only_exact_matches_in_train_contracts(spark, tmp_path):
    contracts = [
        ("1", 0, "Π", "ΠΑ", "1199-11-22", None, split) for split in ("train", "test")
    ]
    input_dir = write_exports(tmp_path, raw_representations=contracts)
    expected = [
        ("1", 0, "π", "ΠΑ", date(1999, 11, 22), None),
        ("1", 0, "Π", "ΠΑ", None, None),
    ]
    assert_same_rows(staging.clean_representations(spark, input_dir), expected)


def test_cell_repair_targets_one_row_of_one_file(spark, tmp_path):
    positions = [("train", 1806225), ("test", 1806225), ("train", 5)]
    input_dir = write_exports(
        tmp_path, raw_requests=[make_request("", *position) for position in positions]
    )

    def stage_requests(rules):
        rows = staging.clean_requests(spark, input_dir, rules).collect()
        by_position = {
            (row.file_split, row.file_row): (row.type, row.enddate) for row in rows
        }
        return [by_position[position] for position in positions]

    unrepaired = ("unknown", None)
    assert stage_requests(Rules()) == [
        ("unknown", date(2014, 3, 4)),
        unrepaired,
        unrepaired,
    ]
    custom_rules = Rules(
        request_repairs=(CellRepair("train", 5, "request_type", "recon"),)
    )
    assert stage_requests(custom_rules) == [unrepaired, unrepaired, ("recon", None)]


def test_extracts_phase_and_power_from_first_phase_keyword(spark, tmp_path):
    cases = {
        "Μονοφασική 8,5 kVA": ("Μονοφασική", 8),
        "Σύνδεση Τριφασική 055, πρώην Μονοφασική 12": ("Τριφασική", 55),
        "Τριφασική  70": ("Τριφασική", None),
        "Τριφασική": (None, None),
    }
    input_dir = write_exports(tmp_path, raw_powers=[("1", text) for text in cases])
    expected = [
        (i, *parsed, text, "1") for i, (text, parsed) in enumerate(cases.items())
    ]
    assert_same_rows(staging.clean_powers(spark, input_dir), expected)


@pytest.mark.parametrize(
    "job, table, blank, unreadable",
    [
        (
            staging.clean_thefts,
            "raw_thefts",
            theft(None, None),
            theft("1/1/20", "soon"),
        ),
        (
            staging.clean_representations,
            "raw_representations",
            ("1", 0, None, None, None, None, "test"),
            ("1", 0, None, None, "soon", None, "test"),
        ),
        (
            staging.clean_requests,
            "raw_requests",
            make_request("", "test", 0),
            make_request("soon", "test", 1),
        ),
    ],
    ids=["thefts", "contracts", "requests"],
)
def test_strict_mode_accepts_blanks_and_rejects_malformed_values(
    spark, tmp_path, job, table, blank, unreadable
):
    assert (
        job(
            spark, write_exports(tmp_path / "good", **{table: [blank]}), STRICT_RULES
        ).count()
        == 1
    )
    malformed_dir = write_exports(tmp_path / "bad", **{table: [blank, unreadable]})
    assert job(spark, malformed_dir).count() == 2
    with pytest.raises(MalformedValueError, match="'soon'"):
        job(spark, malformed_dir, STRICT_RULES)
