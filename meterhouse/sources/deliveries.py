"""Read a delivery from the regional offices as numbered lines of text.

File layouts differ between offices, so a single CSV scan cannot read them. Reading raw lines lets
one job validate any number of files against their own headers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    url_decode,
    when,
)

from meterhouse.errors import MissingInputError
from meterhouse.functions.delimited import split_line, split_fields
from meterhouse.functions.values import map_labels
from meterhouse.operators.columns import evaluate_once, require_columns
from meterhouse.operators.joins import lookup_join, materialize_with_stats
from meterhouse.operators.ordering import renumber_positions
from meterhouse.scratch import materialize
from meterhouse.sources import files
from meterhouse.sources.delimited import with_file_positions
from meterhouse.sources.layouts import DELIVERY_LAYOUTS

FILE_KEY = ("dataset", "file_name")
LINE_COLUMNS = (*FILE_KEY, "line_no", "line_text")
UNKNOWN_DATASET = "unknown"
LINE_TABLE = "export_lines.parquet"
REQUIRED_COLUMNS = {
    layout.name: list(map(layout.header, layout.types)) for layout in DELIVERY_LAYOUTS
}


def load_lines(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> DataFrame:
    """Load a delivery's lines, optionally filtered to one dataset.

    ``folder`` contains either ``export_lines.parquet`` or the raw text files, at any depth. A text
    file is identified by its path relative to the folder. Its dataset is inferred from its base
    name, falling back to its path. If zero or several datasets match, the header is used instead,
    and a file whose header matches none is assigned to the requested dataset.
    """
    table_path = files.join(folder, LINE_TABLE)
    if files.exists(spark, table_path):
        return _filter_by_dataset(
            require_columns(spark.read.parquet(table_path), LINE_COLUMNS, table_path),
            dataset,
        ).select(*LINE_COLUMNS)
    scan_df = _scan_text(spark, folder)
    if dataset:
        scan_df = scan_df.filter(array_contains(_candidate_datasets(), dataset))
    lines_df = with_file_positions(scan_df, "line_no", per_file=True)
    headers_df = lines_df.filter("line_no = 0").withColumnRenamed(
        "line_text", "header_text"
    )
    file_datasets_df = materialize(
        _filter_by_dataset(_with_dataset(headers_df, dataset), dataset).select(
            *FILE_KEY
        )
    )
    return lookup_join(lines_df, file_datasets_df, ["file_name"]).select(*LINE_COLUMNS)


def load_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's dataset and header ``names`` without materializing the data lines."""
    if files.exists(spark, files.join(folder, LINE_TABLE)):
        return extract_file_headers(load_lines(spark, folder))
    first_blocks_df = _scan_text(spark, folder).filter("_metadata.file_block_start = 0")
    indexed_df = first_blocks_df.withColumn("place", monotonically_increasing_id())
    headers_df = indexed_df.groupBy("file_name").agg(
        min_by("line_text", "place").alias("header_text")
    )
    return _with_dataset(headers_df, None)


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with the line number, text and column names of its first line."""
    line = struct(
        col("line_no").alias("header_no"), col("line_text").alias("header_text")
    )
    headers_df = (
        lines_df.groupBy(*FILE_KEY)
        .agg(F.min(line).alias("first"))
        .select(*FILE_KEY, "first.*")
    )
    return evaluate_once(
        materialize_with_stats(headers_df), "names", split_fields(col("header_text"))
    )


def extract_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, with_positions: bool = False
) -> DataFrame:
    """Return the non-empty data lines of each file in ``headers_df``, joined to its header row.

    ``with_positions`` adds ``file_row``, the line's index among its file's non-empty data lines.
    """
    non_empty_df = lines_df.filter(col("line_text") != "")
    is_data_line = col("line_no") > col("header_no")
    if not with_positions:
        return lookup_join(non_empty_df, headers_df, FILE_KEY, where=is_data_line)
    numbered_df = renumber_positions(non_empty_df, FILE_KEY, "line_no", "file_row")
    return lookup_join(
        numbered_df, headers_df, FILE_KEY, where=is_data_line, keys_like=non_empty_df
    ).withColumn("file_row", expr("file_row - int(header_text != '')"))


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, preserving quotes."""
    return evaluate_once(lines_df, "fields", split_line(col("line_text")))


def field_index(name: Column | str) -> Column:
    """Return the zero-based index of a column in the header's ``names``, or -1 if it is missing."""
    return (array_position("names", name) - 1).cast("int")


def _scan_text(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, folder):
        raise MissingInputError(f"no delivery in {folder}")
    root = files.qualify_path(spark, folder)
    root = root if files.is_folder(spark, root) else root.rpartition("/")[0]
    depth = len([segment for segment in root.split("/") if segment])
    relative_path = regexp_replace("_metadata.file_path", f"^([^/]+/+){{{depth}}}", "")
    # The path is URI-encoded, so "+" is literal. Escape it or url_decode turns it into a space.
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    scan_df = spark.read.text(str(folder), recursiveFileLookup=True)
    return scan_df.select(file_name.alias("file_name"), col("value").alias("line_text"))


def _infer_datasets_from_path() -> Column:
    def extract_dataset_names(text: Column) -> Column:
        matches = regexp_extract_all(
            lower(text), lit("|".join(REQUIRED_COLUMNS)), lit(0)
        )
        return array_distinct(matches)

    basename_matches = extract_dataset_names(substring_index("file_name", "/", -1))
    return when(size(basename_matches) > 0, basename_matches).otherwise(
        extract_dataset_names(col("file_name"))
    )


def _candidate_datasets() -> Column:
    inferred = _infer_datasets_from_path()
    return when(size(inferred) > 0, inferred).otherwise(lit(list(REQUIRED_COLUMNS)))


def _with_dataset(headers_df: DataFrame, requested_dataset: str | None) -> DataFrame:
    """Add ``names`` and the inferred ``dataset``, based on ``file_name`` and ``header_text``."""

    def has_required_columns(dataset: Column) -> Column:
        return size(array_except(map_labels(dataset, REQUIRED_COLUMNS), "names")) == 0

    candidates = _candidate_datasets()
    requested = lit(requested_dataset).cast("string")
    header_matches = F.filter(candidates, has_required_columns)
    dataset = coalesce(
        when(array_contains(header_matches, requested), requested),
        get(header_matches, 0),
        when(array_contains(candidates, requested), requested),
        get(_infer_datasets_from_path(), 0),
        lit(UNKNOWN_DATASET),
    )
    parsed_df = evaluate_once(headers_df, "names", split_fields(col("header_text")))
    return parsed_df.withColumn("dataset", dataset)


def _filter_by_dataset(df: DataFrame, dataset: str | None) -> DataFrame:
    return df.filter(col("dataset") == dataset) if dataset else df
