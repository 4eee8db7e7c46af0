"""Tests for stored tables, Feather I/O and the shared scratch directory."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.dataset
import pyarrow.feather
import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from meterhouse import scratch
from meterhouse.errors import InputError, MissingInputError
from meterhouse.operators.joins import fits_broadcast
from meterhouse.sources import files
from meterhouse.sources.feather import read_feather, write_feather
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable
from tests.support import assert_same_rows, inject_task_failures, settings

SCHEMA = "text string, number bigint, energy double, day date, flag boolean"
ROWS = [
    (None, None, None, None, None),
    ("", 2**63 - 1, math.nan, date(1678, 1, 1), True),
    (' 007 "Ω"|' + "x" * 50_000, -1, -0.5, date(2261, 12, 31), False),
]


@pytest.fixture
def rows(spark):
    return create_literal_table(spark, ROWS, SCHEMA)


def inject_task_failure(df):
    """Make one of several tasks raise an error to simulate a failed job."""
    failing_col = when(col("number") == -1, raise_error(lit("lost"))).otherwise(
        col("text")
    )
    return df.repartition(3, "number").withColumn("text", failing_col)


def read_with_pyarrow(table: StoredTable) -> list[tuple]:
    arrow_table = pyarrow.dataset.dataset(
        Path(table.folder), format=table.file_format
    ).to_table()
    assert arrow_table.column_names == StructType.fromDDL(SCHEMA).names
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@pytest.mark.parametrize("file_format", ["parquet", "feather"])
class TestEveryFormat:
    @pytest.fixture
    def table(self, spark, tmp_path, file_format):
        return StoredTable(spark, tmp_path / "a table 100% Ω", file_format)

    def test_replace_overwrites_and_round_trips_values_and_types(self, table, rows):
        table.replace(rows)
        stored_df = table.replace(rows)
        assert stored_df.dtypes == rows.dtypes
        assert_same_rows(stored_df, ROWS)

    def test_empty_table_preserves_schema(self, table, rows):
        stored_df = table.replace(rows.limit(0))
        assert (stored_df.dtypes, stored_df.collect()) == (rows.dtypes, [])

    def test_append_adds_rows(self, table, rows):
        table.append(rows)
        assert_same_rows(table.append(rows), ROWS * 2)

    def test_task_retries_do_not_write_duplicates(self, spark, table):
        stored_df = table.replace(
            inject_task_failures(spark.range(60_000, numPartitions=2))
        )
        assert stored_df.selectExpr("count(id)", "count(DISTINCT id)").first() == (
            60_000,
            60_000,
        )
        assert [path for path in Path(table.folder).iterdir() if path.is_dir()] == []

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        with pytest.raises(Exception, match="lost"):
            table.replace(inject_task_failure(rows))
        with pytest.raises(MissingInputError):
            table.read()
        table.replace(rows)
        with pytest.raises(Exception, match="lost"):
            table.append(inject_task_failure(rows))
        assert_same_rows(table.read(), ROWS)
        assert_same_rows(read_with_pyarrow(table), ROWS)

    def test_external_readers_see_exactly_the_current_rows(self, spark, table, rows):
        for new_df, expected in [(rows, ROWS), (rows, ROWS), (rows.limit(0), [])]:
            StoredTable(spark, table.folder, table.file_format).replace(new_df)
            assert_same_rows(read_with_pyarrow(table), expected)
        table.append(rows)
        assert_same_rows(read_with_pyarrow(table), ROWS)
        if table.file_format == "parquet":
            assert_same_rows(spark.read.parquet(table.folder), ROWS)

    @pytest.mark.parametrize(
        "write, expected", [("replace", ROWS[:1]), ("append", ROWS + ROWS[:1])]
    )
    def test_recovers_from_crash_between_renames(
        self, spark, table, rows, monkeypatch, write, expected
    ):
        table.replace(rows)
        original_rename = files.rename

        def fail_rename_into_table(session, source, destination):
            if destination.startswith(table.folder):
                raise OSError("lost")
            original_rename(session, source, destination)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
            patch.setattr(files, "rename", fail_rename_into_table)
            getattr(table, write)(rows.where("text IS NULL"))
        assert_same_rows(StoredTable(spark, table.folder).read(), expected)
        assert_same_rows(read_with_pyarrow(table), expected)

    def test_read_supports_column_projection(self, table, rows):
        table.replace(rows)
        assert_same_rows(
            table.read(["day", "number"]), [(row[3], row[1]) for row in ROWS]
        )


def test_append_rejects_schema_or_format_mismatch(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.replace(rows)
    with pytest.raises(ValueError, match="cannot be mixed"):
        table.append(rows.drop("flag"))
    with pytest.raises(ValueError, match="cannot be mixed"):
        StoredTable(spark, tmp_path, "feather").append(rows)


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    partition_expr = expr("id div 10")
    table.replace_partitions(spark.range(8, 12), partition_expr)
    untouched_files = set((tmp_path / "partition=0").iterdir())
    merged_df = table.replace_partitions(spark.range(19, 21), partition_expr)
    assert_same_rows(merged_df, [(8,), (9,), (19,), (20,)])
    assert set((tmp_path / "partition=0").iterdir()) == untouched_files
    assert_same_rows(table.read_partitions([2, 7]), [(20,)])
    assert_same_rows(table.read_partitions([7]), [])


def test_writer_cleans_up_only_its_own_versions(spark, tmp_path, rows):
    StoredTable(spark, tmp_path / "table").replace(rows)
    table = StoredTable(spark, tmp_path / "table")
    for _ in range(3):
        table.replace(rows)
    [first_version] = table.superseded()
    assert_same_rows(spark.read.parquet(first_version), ROWS)
    assert list(Path(table.beside("versions")).iterdir()) == [Path(first_version)]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "minutes.txt").write_text("keep me")
    with pytest.raises(InputError, match="minutes.txt"):
        StoredTable(spark, tmp_path).replace(rows)


def test_feather_table_over_threshold_is_not_broadcast(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "feather")
    table.replace(spark.range(20_000).selectExpr("id", "md5(string(id)) AS code"))
    for size_ratio, should_fit in [(0.9, False), (1.5, True)]:
        threshold = str(int(size_ratio * table.data_bytes()))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(table.read()) == should_fit


def test_each_feather_part_file_is_independently_readable(tmp_path, rows):
    write_feather(rows.repartitionByRange(3, "number"), str(tmp_path / "export"))
    parts = [
        pyarrow.feather.read_table(path) for path in (tmp_path / "export").iterdir()
    ]
    assert len(parts) > 1
    assert_same_rows(
        [tuple(row.values()) for part in parts for row in part.to_pylist()], ROWS
    )
    with pytest.raises(FileExistsError):
        write_feather(rows, str(tmp_path / "export"))


def test_read_feather_preserves_pandas_types(spark, tmp_path):
    pandas_df = pd.DataFrame(
        {
            "id": pd.array([1, None], "Int64"),
            "level": pd.Categorical(["LOW", None]),
            "day": pd.to_datetime(["2020-01-02", None]),
        }
    )
    path = tmp_path / "table.feather"
    pandas_df.to_feather(path)
    assert_same_rows(
        read_feather(spark, [path]), [(1, "LOW", datetime(2020, 1, 2)), (None,) * 3]
    )
    projected_df = read_feather(
        spark, [path], StructType.fromDDL("day date, id bigint")
    )
    assert_same_rows(projected_df, [(date(2020, 1, 2), 1), (None, None)])


def test_large_feather_file_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "large.feather"
    pd.DataFrame({"id": range(10_007)}).to_feather(path, chunksize=100)
    df = read_feather(spark, [path], slice_bytes=path.stat().st_size // 6)
    assert max(df.rdd.glom().map(len).collect()) < 10_007 / 3
    assert_same_rows(df, zip(range(10_007)))


def test_materialize_writes_to_shared_scratch_directory(spark, rows):
    scratch_dir = scratch.shared_folder(spark).removeprefix("file:")
    materialized_files = scratch.materialize(rows).inputFiles()
    assert materialized_files and all(
        scratch_dir in path for path in materialized_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
