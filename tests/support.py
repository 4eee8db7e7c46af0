"""Helpers to build small export folders and to compare results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import layouts

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>"}
TABLE_TYPES = {layout.table: layout.table_types for layout in layouts.ALL_LAYOUTS} | {
    "export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    }
}
# Disable broadcast joins and partition coalescing so small tables use large-table query plans.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows of a raw table as one Parquet file."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_TYPES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_exports(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables to a folder; omitted tables are written empty."""
    for table in TABLE_TYPES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over a folder's tables and return the schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            path = Path(folder, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).to_view(table)
        result = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL query result."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    collected = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (collected, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def run_cases_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run a function on the cases concurrently, since one small Spark job leaves most cores idle.

    Return one future per case, so each test can retrieve its own result or exception.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Fail the first attempt of every task after it has emitted its rows."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_sampling(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Return a list that records every DataFrame sampled from now on; each sample costs a scan."""
    dataframe_cls = type(spark.range(0))
    sampled_dfs = []
    original_sample = dataframe_cls.sample

    def sample_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    return sampled_dfs


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: Sequence) -> tuple:
    exact = ["float" if isinstance(value, float) else repr(value) for value in row]
    floats = [(1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)]
    return exact, floats


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
