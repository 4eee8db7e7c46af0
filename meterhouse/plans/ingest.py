"""Validate delivered text files, load the valid lines and quarantine the malformed ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterhouse.concurrency import run_concurrently
from meterhouse.errors import MissingColumnsError, MalformedValueError
from meterhouse.functions.delimited import unquote
from meterhouse.functions.values import map_labels
from meterhouse.operators.columns import evaluate_once
from meterhouse.operators.joins import lookup_join, materialize_with_stats
from meterhouse.operators.unions import union_all
from meterhouse.scratch import resolve_output_folder
from meterhouse.sources import files, layouts
from meterhouse.sources.deliveries import (
    FILE_KEY,
    LINE_COLUMNS,
    REQUIRED_COLUMNS,
    extract_data_lines,
    field_index,
    extract_file_headers,
    load_headers,
    load_lines,
    with_fields,
)
from meterhouse.sources.layouts import (
    DELIVERY_LAYOUTS,
    MISSING_TOKENS,
    TYPE_PARSERS,
    ExportLayout,
)
from meterhouse.sources.tables import StoredTable

THEFT_LABELS = {"simeio_entopismou": "place", "tropos_entopismou": "method"}


def build_header_report(headers: DataFrame) -> DataFrame:
    """Compare each file's header with the required columns of its dataset."""
    key_columns = lit(["ACCT_NBR", "SUCCESSOR"])
    required = coalesce(map_labels("dataset", REQUIRED_COLUMNS), key_columns)
    missing = array_except(required, "names")
    extra = array_except(array_remove("names", ""), required)
    return headers.select(
        *FILE_KEY,
        array_join(sort_array(missing), ",").alias("missing_columns"),
        array_join(sort_array(extra), ",").alias("extra_columns"),
        (size(missing) == 0).alias("accepted"),
    )


def find_malformed_lines(
    lines: DataFrame,
    headers: DataFrame,
    known_layouts: Sequence[ExportLayout] = DELIVERY_LAYOUTS,
) -> DataFrame:
    """Return the malformed lines, each with its ``reason`` and its leftmost ``bad_column``.

    A column is validated if any of ``known_layouts`` gives its header name a non-string type.
    """
    column_types = {
        layout.header(name): data_type
        for layout in known_layouts
        for name, data_type in layout.types.items()
        if data_type != "string"
    }
    allows_null_tokens = col("dataset").isin(
        [layout.name for layout in DELIVERY_LAYOUTS if layout.blank_is_null]
    )

    def build_type_check(name: Column, index: Column) -> Column:
        data_type = map_labels(name, column_types)
        return struct(index.alias("index"), name.alias("name"), data_type.alias("kind"))

    checks = F.filter(
        transform("names", build_type_check), lambda check: check["kind"].isNotNull()
    )
    split_lines = with_fields(
        extract_data_lines(lines, evaluate_once(headers, "checks", checks))
    )
    exploded = split_lines.select("*", inline_outer("checks"))
    cells = evaluate_once(exploded, "text", unquote(get("fields", "index")))

    text, data_type = col("text"), col("kind")
    parse_failures = [
        when(data_type == name, parse(text).isNull())
        for name, parse in TYPE_PARSERS.items()
    ]
    is_missing = (text == "") | (allows_null_tokens & text.isin(*MISSING_TOKENS))
    reason = (
        when(col("line_text") == col("header_text"), "repeated_header")
        .when(size("fields") != size("names"), "field_count")
        .when(coalesce(*parse_failures) & ~is_missing, "bad_value")
    )
    first_bad_column = when(col("reason") == "bad_value", min_by("name", "index"))
    return (
        cells.withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy(*LINE_COLUMNS, "reason")
        .agg(first_bad_column.alias("bad_column"))
    )


def parse_typed_rows(
    lines: DataFrame, headers: DataFrame, layout: ExportLayout, numbered: bool = False
) -> DataFrame:
    """Parse one dataset's lines into typed rows, resolving each file's columns by name.

    Malformed lines and files missing a required column are skipped.
    ``numbered`` adds ``file_row``, the position among the file's data lines, including bad ones.
    """
    indexes = array(*(field_index(layout.header(name)) for name in layout.types))
    indexed_headers = headers.withColumn("indexes", indexes)
    data_lines = extract_data_lines(
        lines, indexed_headers.filter(array_min("indexes") >= 0), numbered
    )

    raw_columns = {}
    typed_columns = []
    is_valid = lit(True)
    for i, (name, data_type) in enumerate(layout.types.items()):
        raw_columns[name] = unquote(expr(f"get(fields, indexes[{i}])"))
        typed_columns.append(layout.value(col(name), data_type).alias(name))
        if data_type != "string":
            is_valid &= col("row")[name].isNotNull() | layout.filled(col(name)).isNull()

    split_lines = with_fields(data_lines).filter(size("fields") == size("names"))
    rows = evaluate_once(
        split_lines.withColumns(raw_columns), "row", struct(*typed_columns)
    )
    position_columns = ["line_no", "file_row"] if numbered else ["line_no"]
    return rows.filter(is_valid).select("file_name", *position_columns, "row.*")


def select_common_fields(lines: DataFrame) -> DataFrame:
    """Project each line with a valid field count onto the columns all its dataset's files share."""
    headers = extract_file_headers(lines)
    file_counts = headers.groupBy("dataset").count()
    names = headers.select("dataset", explode(array_distinct("names")).alias("name"))
    shared_names = (
        names.groupBy("dataset", "name").count().join(file_counts, ["dataset", "count"])
    )
    common_columns = shared_names.groupBy("dataset").agg(
        collect_list("name").alias("common")
    )

    indexed_headers = (
        lookup_join(headers, common_columns, ["dataset"], "left")
        .withColumn("column_names", sort_array(coalesce("common", array())))
        .withColumn("indexes", transform("column_names", field_index))
    )
    values = transform("indexes", lambda index: unquote(get("fields", index)))
    return (
        with_fields(extract_data_lines(lines, materialize_with_stats(indexed_headers)))
        .filter(col("line_text") != col("header_text"))
        .filter(size("fields") == size("names"))
        .select(*FILE_KEY, "line_no", "column_names", values.alias("field_values"))
    )


def ingest_files(
    spark: SparkSession,
    folder: str,
    layout: ExportLayout,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one dataset of a delivery to the table ``typed/<dataset>`` and read it back.

    Files rejected for missing columns are listed in ``quarantine/<dataset>_files``.
    """
    output = resolve_output_folder(spark, output)
    lines = load_lines(spark, folder, layout.name)
    headers = extract_file_headers(lines)
    if strict:
        _require_well_formed(lines, headers, layout)
    rows = parse_typed_rows(lines, headers, layout, numbered=layout is layouts.REQUESTS)
    typed_table = StoredTable(spark, files.join(output, "typed", layout.name))
    quarantine_table = StoredTable(
        spark, files.join(output, "quarantine", f"{layout.name}_files")
    )
    return run_concurrently(
        spark,
        lambda: typed_table.replace(rows.withColumnsRenamed(THEFT_LABELS)),
        lambda: quarantine_table.replace(
            build_header_report(headers).filter("NOT accepted")
        ),
    )[0]


def ingest_consumption_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load delivered meter readings into a typed table, keeping codes as strings."""
    return ingest_files(spark, folder, layouts.CONSUMPTIONS, output, strict)


def ingest_record_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load delivered account records into a typed table, keeping class codes as strings."""
    return ingest_files(spark, folder, layouts.RECORDS, output, strict)


def ingest_representation_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load delivered supplier contracts, keeping start dates as strings for later repair."""
    return ingest_files(spark, folder, layouts.REPRESENTATIONS, output, strict)


def ingest_request_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load delivered service requests, adding the row numbers used by positional repairs."""
    return ingest_files(spark, folder, layouts.REQUESTS, output, strict)


def ingest_theft_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load delivered theft cases, keeping manually entered dates as strings."""
    return ingest_files(spark, folder, layouts.THEFTS, output, strict)


def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing and extra columns of each delivered file."""
    return build_header_report(load_headers(spark, folder))


def quarantine_bad_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine a delivery's malformed lines with their reasons and write per-file line counts."""
    quarantine_path = files.join(resolve_output_folder(spark, output), "quarantine")
    lines = load_lines(spark, folder)
    headers = extract_file_headers(lines)
    malformed = find_malformed_lines(lines, headers)
    rejected = StoredTable(spark, files.join(quarantine_path, "lines")).replace(
        malformed
    )

    def select_counts(df: DataFrame, read_expr: str, bad_expr: str) -> DataFrame:
        return df.selectExpr(*FILE_KEY, f"{read_expr} AS read", f"{bad_expr} AS bad")

    # lines_read counts non-empty lines, excluding the header.
    partial_counts = [
        select_counts(lines, "int(line_text != '')", "0"),
        select_counts(headers, "-int(header_text != '')", "0"),
        select_counts(rejected, "0", "1"),
    ]
    counts = (
        union_all(partial_counts)
        .groupBy(*FILE_KEY)
        .agg(F.sum("read").alias("lines_read"), F.sum("bad").alias("lines_rejected"))
    )
    StoredTable(spark, files.join(quarantine_path, "file_counts")).replace(counts)
    return rejected


def union_common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Union each dataset's files by column name, keeping only their common columns as strings."""
    return select_common_fields(load_lines(spark, folder))


def _require_well_formed(
    lines: DataFrame, headers: DataFrame, layout: ExportLayout
) -> None:
    if (
        bad_file := build_header_report(headers)
        .filter(~col("accepted"))
        .orderBy("file_name")
        .first()
    ):
        raise MissingColumnsError(
            f"{bad_file.file_name} lacks {bad_file.missing_columns}"
        )
    if (
        bad_line := find_malformed_lines(lines, headers, [layout])
        .orderBy("file_name", "line_no")
        .first()
    ):
        detail = (
            f"{bad_line.reason} in {bad_line.bad_column}"
            if bad_line.bad_column
            else bad_line.reason
        )
        raise MalformedValueError(
            f"{bad_line.file_name}, line {bad_line.line_no}: {detail}"
        )


JOBS = [
    ingest_consumption_files,
    ingest_record_files,
    ingest_representation_files,
    ingest_request_files,
    ingest_theft_files,
    check_file_headers,
    quarantine_bad_lines,
    union_common_columns,
]
