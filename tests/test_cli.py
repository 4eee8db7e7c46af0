"""Test the command-line interface."""

from datetime import date

import pytest

from meterhouse import cli
from meterhouse.sources.tables import StoredTable
from tests.support import write_exports


@pytest.fixture
def folder(spark, tmp_path):
    return write_exports(
        tmp_path / "in", raw_thefts=[("1", 0, None, "soon", None, 1.0, "p", "m")]
    )


def test_help_lists_every_job():
    help_text = cli.build_parser(cli.get_jobs()).format_help()
    assert all(name in help_text for name in cli.get_jobs())


def test_passes_options_to_job_and_saves_result(spark, tmp_path, folder):
    save_path = str(tmp_path / "saved")
    cli.main(
        ["clean_thefts", folder, "--theft-date-filler", "1-1-1985", "--save", save_path]
    )
    assert StoredTable(spark, save_path).read().first().date == date(1985, 1, 1)


def test_table_writing_job_requires_output_and_prints_rows(tmp_path, folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["dim_methods", folder])
    cli.main(["dim_methods", folder, "--output", str(tmp_path / "out")])
    assert "method_eng" in capsys.readouterr().out
    assert (tmp_path / "out" / "primary" / "methods").is_dir()


def test_malformed_input_exits_with_short_error_message(folder):
    with pytest.raises(
        SystemExit, match="meterhouse: cannot read detection_date 'soon'"
    ):
        cli.main(["clean_thefts", folder, "--strict"])


@pytest.mark.parametrize(
    "options, ends",
    [
        ([], [None, date(2014, 3, 4)]),
        (["--request-repairs"], [None, None]),
        (
            ["--request-repairs", "train:7:completion_date=2020-01-02"],
            [date(2020, 1, 2), None],
        ),
    ],
)
def test_request_repairs_can_be_overridden_or_disabled(spark, tmp_path, options, ends):
    rows = [
        ("1", 0, "recon", "compl", None, None, "train", file_row)
        for file_row in (7, 1806225)
    ]
    folder = write_exports(tmp_path / "in", raw_requests=rows)
    save_path = str(tmp_path / "saved")
    cli.main(["clean_requests", folder, "--save", save_path, *options])
    assert [
        row.enddate
        for row in spark.read.parquet(save_path).orderBy("file_row").collect()
    ] == ends
