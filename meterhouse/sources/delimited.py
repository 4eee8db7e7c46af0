"""Read and write pipe-delimited UTF-8 files with a header line.

Multiline fields are not supported, which keeps large files splittable across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    trim,
)
from pyspark.sql.types import StructType

from meterhouse.errors import MalformedValueError
from meterhouse.functions.delimited import split_line
from meterhouse.operators.columns import quoted, require_columns, require_parseable
from meterhouse.scratch import materialize
from meterhouse.sources.layouts import ExportLayout

CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read files that share the same header. Without a schema, all columns are strings.

    A mismatched header fails the job instead of silently misaligning columns.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    return reader.csv([str(path) for path in paths], schema)


def write_delimited(rows: DataFrame, folder: str) -> None:
    """Write one file per partition, each with a header. ``folder`` must not already exist."""
    rows.write.options(**CSV_OPTIONS).csv(str(folder))


def read_export_file(
    spark: SparkSession,
    path: str,
    layout: ExportLayout,
    strict: bool = False,
    with_positions: bool = True,
) -> DataFrame:
    """Read one export file, selecting columns by header name and casting to the declared types.

    Extra columns are ignored. Malformed values and fields missing from truncated lines become
    null, or raise if ``strict`` is set. Computing ``file_row`` materializes a copy of the file;
    disable ``with_positions`` to skip both the copy and the column.
    """
    headers = {name: layout.header(name) for name in layout.types}
    raw_df = require_columns(read_delimited(spark, [path]), headers.values(), path)
    string_df = raw_df.select(
        *(
            layout.filled(col(quoted(header))).alias(name)
            for name, header in headers.items()
        )
    )
    parsed_cols = {
        name: layout.value(col(name), dtype)
        for name, dtype in layout.loaded_types.items()
    }
    if strict:
        _require_field_count(spark, path, len(raw_df.columns))
        require_parseable(string_df, parsed_cols)
    typed_df = string_df.withColumns(parsed_cols)
    return (
        with_file_positions(typed_df, "file_row")
        if layout.positioned and with_positions
        else typed_df
    )


def with_file_positions(
    scan_df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add a zero-based row number, in file order, to an unfiltered file scan.

    Numbering continues across files in path order unless ``per_file`` is set. Each task numbers
    its own blocks, and the offsets come from per-block row counts (one row per 128 MB or so), so
    the data is parsed once and never sorted.
    """
    block_key = ["_file", "_block"]
    indexed_df = materialize(
        scan_df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias(output_col),
        )
    )
    block_stats_df = indexed_df.groupBy(*block_key).agg(
        count("*").alias("size"), F.min(output_col).alias("first")
    )
    block_window = Window.partitionBy("_file" if per_file else lit(0)).orderBy(
        *block_key
    )
    offset = F.sum("size").over(block_window) - col("size") - col("first")
    offsets_df = materialize(block_stats_df.select(*block_key, offset.alias("_shift")))
    # Grouping proves the join key is unique, so Catalyst drops the join if the row number is unused.
    unique_offsets_df = offsets_df.groupBy(*block_key).agg(
        F.max("_shift").alias("_shift")
    )
    numbered_df = indexed_df.join(unique_offsets_df, block_key, "left").withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return numbered_df.drop(*block_key, "_shift")


def _require_field_count(spark: SparkSession, path: str, expected_count: int) -> None:
    line = col("value")
    is_malformed = (trim(line) != "") & (size(split_line(line)) != expected_count)
    if malformed_row := spark.read.text(path).filter(is_malformed).first():
        raise MalformedValueError(
            f"{path} has a line without {expected_count} fields: {malformed_row.value}"
        )
