"""Tests for streaming jobs with out-of-order input, restarts and failure recovery."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.errors import MissingInputError, StaleTableError
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources import files
from meterhouse.sources.literals import create_literal_table
from meterhouse.streaming import readings, readings_sql, requests, requests_sql
from meterhouse.streaming.sinks import BatchSink
from tests.support import (
    TABLE_TYPES,
    assert_matches_sql,
    assert_same_rows,
    spy_on_sampling,
    get_physical_plan,
    write_rows,
)

FILE_COUNT = 3


@pytest.fixture
def run_with_mishaps(spark, tmp_path, awkward_rows, monkeypatch):
    """Run a stream over shuffled input and return its output after the first and last files.

    In between, one run fails right after writing a micro-batch, forcing Spark to replay it.
    """

    def run(job, table):
        rows = random.Random(0).sample(awkward_rows[table], len(awkward_rows[table]))
        job_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))

        def write_input_file(file_index):
            path = Path(job_args[1], f"{table}.parquet", f"{file_index}.parquet")
            write_rows(path, table, rows[file_index::FILE_COUNT])

        write_input_file(0)
        initial_rows = job(*job_args).collect()
        for file_index in range(1, FILE_COUNT):
            write_input_file(file_index)

        original_add = BatchSink.add

        def add_then_fail(*args):
            original_add(*args)
            raise OSError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(BatchSink, "add", add_then_fail)
            job(*job_args, files_per_batch=1)
        return initial_rows, job(*job_args, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            readings.stream_monthly_energy,
            "raw_consumptions",
            readings_sql.MONTHLY_ENERGY,
        ),
        (readings.stream_meter_state, "raw_consumptions", readings_sql.METER_STATE),
        (requests.stream_reconnections, "raw_requests", requests_sql.RECONNECTIONS),
    ],
    ids=["monthly energy", "meter state", "reconnections"],
)
def test_output_matches_sql_after_failure_recovery(
    run_with_mishaps, awkward_tables, job, table, sql
):
    assert_matches_sql(run_with_mishaps(job, table)[1], awkward_tables, sql)


def test_appends_each_reading_exactly_once(
    spark, tmp_path, run_with_mishaps, awkward_tables
):
    Warehouse(spark, str(tmp_path / "out")).build(
        awkward_tables, ["accounts", "meters", "rates"]
    )
    _, final_df = run_with_mishaps(
        readings.stream_fact_consumptions, "raw_consumptions"
    )
    assert_matches_sql(final_df, awkward_tables, readings_sql.ENCODED_READINGS)


def test_large_batch_is_scanned_only_for_key_extraction_and_write(
    spark, tmp_path, awkward_rows, awkward_tables, as_if_large, monkeypatch
):
    Warehouse(spark, str(tmp_path / "out")).build(
        awkward_tables, ["accounts", "meters", "rates"]
    )
    for file_index, rows in enumerate([awkward_rows["raw_consumptions"], []]):
        path = tmp_path / "raw_consumptions.parquet" / f"{file_index}.parquet"
        write_rows(path, "raw_consumptions", rows)
    scan_counts = []
    key_files = []
    original_add = BatchSink.add

    def spy_add(sink, batch_df, batch_id):
        assert not any(files.exists(spark, file) for file in key_files)
        scan_counts.append(get_physical_plan(batch_df).count("Scan ExistingRDD"))
        key_files.extend(
            file for file in batch_df.inputFiles() if "/intermediate-" in file
        )
        original_add(sink, batch_df, batch_id)

    monkeypatch.setattr(BatchSink, "add", spy_add)
    sampled_dfs = spy_on_sampling(spark, monkeypatch)
    fact_df = readings.stream_fact_consumptions(
        spark, str(tmp_path), str(tmp_path / "out"), 1
    )
    assert scan_counts == [1, 1]
    assert not any("ExistingRDD" in get_physical_plan(df) for df in sampled_dfs)
    assert key_files and not any(files.exists(spark, file) for file in key_files)
    assert_matches_sql(fact_df, awkward_tables, readings_sql.ENCODED_READINGS)


def test_stream_fails_after_dimension_rebuild(spark, tmp_path, awkward_tables):
    readings.stream_fact_consumptions(spark, awkward_tables, str(tmp_path))
    Warehouse(spark, str(tmp_path)).build(awkward_tables, ["meters"])
    with pytest.raises(StaleTableError):
        readings.stream_fact_consumptions(spark, awkward_tables, str(tmp_path))


def test_stream_cannot_resume_without_checkpoint(spark, tmp_path, awkward_tables):
    sink = BatchSink(spark, str(tmp_path), "reconnections", requests.MATCH_SCHEMA)
    sink.add(sink.read(), 0)
    with pytest.raises(MissingInputError, match="cannot be continued"):
        requests.stream_reconnections(spark, awkward_tables, str(tmp_path))


def test_meter_ids_are_dense_and_stable(run_with_mishaps, awkward_tables):
    initial_rows, final_df = run_with_mishaps(
        readings.stream_meter_ids, "raw_consumptions"
    )
    assert_matches_sql(
        final_df.drop("meter_id"), awkward_tables, readings_sql.METERS_WITHOUT_IDS
    )
    meter_ids = {row.ms_meter_nbr: row.meter_id for row in final_df.collect()}
    assert sorted(meter_ids.values()) == list(range(len(meter_ids)))
    assert all(meter_ids[row.ms_meter_nbr] == row.meter_id for row in initial_rows)


def test_late_arriving_meter_gets_next_id(spark, tmp_path):
    for file_index, meters in enumerate([["b"], ["b", None, "a"]]):
        rows = [
            ("1", 0, meter, None, None, None, "train", i)
            for i, meter in enumerate(meters)
        ]
        path = tmp_path / "raw_consumptions.parquet" / f"{file_index}.parquet"
        write_rows(path, "raw_consumptions", rows)
        meters_df = readings.stream_meter_ids(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        meters_df, [("b", 0, 2, None), ("a", 1, 1, None), (None, 2, 1, None)]
    )


def test_keyed_sink_upserts_latest_row_per_key(spark, tmp_path):
    schema = "key string, value int"
    sink = BatchSink(spark, str(tmp_path), "state", schema, ["key"])
    for batch_id, key in enumerate([None, "a", None, "b", "a"]):
        sink.add(create_literal_table(spark, [(key, batch_id)], schema), batch_id)
    assert_same_rows(sink.read(), [(None, 2), ("b", 3), ("a", 4)])
    assert spark.read.parquet(str(tmp_path / "state")).count() == 3
    assert sink.holds_batch(4) and not sink.holds_batch(5)


def test_small_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    sink = BatchSink(spark, str(tmp_path), "state", "id bigint", ["id"])
    sink.add(spark.range(100), 0)
    files_before = set(sink.read().inputFiles())
    assert len(sink.read(matching=spark.range(1)).inputFiles()) == 1 < len(files_before)
    sink.add(spark.range(1), 1)
    assert len(files_before - set(sink.read().inputFiles())) == 1


def test_late_arriving_keys_get_ids_before_fact_write(spark, tmp_path):
    for file_index, key in enumerate("ba"):
        path = tmp_path / "in" / "raw_consumptions.parquet" / f"{file_index}.parquet"
        write_rows(
            path,
            "raw_consumptions",
            [(key, 0, key, key, 1.0, None, "train", file_index)],
        )
        for table in TABLE_TYPES.keys() - {"raw_consumptions"}:
            write_rows(tmp_path / "in" / f"{table}.parquet", table, [])
        fact_df = readings.stream_fact_consumptions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(
        fact_df.select("file_row", "account_id", "meter_id", "rate_id"),
        [[0] * 4, [1] * 4],
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path / "out")).read("accounts"), enumerate("ba")
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, awkward_tables
):
    readings.stream_monthly_energy(spark, awkward_tables, str(tmp_path))
    assert "RocksDB" in (tmp_path / "_monthly_energy.stream/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
