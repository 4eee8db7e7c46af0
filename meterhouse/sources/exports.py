"""Load the raw exports from a folder.

Each export is either a Parquet table, such as ``raw_records.parquet``, or the distributor's
delimited files. Both formats load with the same columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.concurrency import map_concurrently
from meterhouse.errors import MissingInputError
from meterhouse.operators.columns import cast_columns, require_columns
from meterhouse.operators.unions import union_tagged
from meterhouse.sources import files
from meterhouse.sources.delimited import read_export_file
from meterhouse.sources.layouts import ExportLayout


def get_table_path(folder: str, layout: ExportLayout) -> str:
    """Return the path of an export's Parquet table, which may be a single file or a folder."""
    return files.join(folder, f"{layout.table}.parquet")


def load_export(
    spark: SparkSession,
    folder: str,
    layout: ExportLayout,
    strict: bool = False,
    with_positions: bool = True,
) -> DataFrame:
    """Load a raw export without applying repairs, raising if a file or column is missing.

    Test and train rows are returned in one DataFrame, distinguished by ``file_split``. Disable
    ``with_positions`` to omit ``file_row``, which is expensive to compute for delimited files.
    """
    paths = _resolve_export_paths(spark, folder, layout)
    excluded_cols = [] if with_positions else ["file_row"]
    if paths == [get_table_path(folder, layout)]:
        df = require_columns(
            spark.read.parquet(*paths), layout.table_types, layout.table
        )
        return cast_columns(df, layout.table_types).drop(*excluded_cols)

    def read_file(path: str) -> DataFrame:
        return read_export_file(spark, path, layout, strict, with_positions)

    dfs = map_concurrently(spark, read_file, paths)
    if not layout.has_splits:
        return dfs[0]
    columns = [name for name in layout.table_types if name not in excluded_cols]
    return union_tagged(dict(zip(layout.files, dfs)), "file_split").select(*columns)


def load_exports(
    spark: SparkSession,
    folder: str,
    layouts: Sequence[ExportLayout],
    strict: bool = False,
) -> list[DataFrame]:
    """Load several exports, listing their files concurrently."""
    return map_concurrently(
        spark, lambda layout: load_export(spark, folder, layout, strict), layouts
    )


def fingerprint_export(spark: SparkSession, folder: str, layout: ExportLayout) -> str:
    """Return a fingerprint that changes when an export's files are moved, resized or rewritten."""
    return files.fingerprint_paths(spark, _resolve_export_paths(spark, folder, layout))


def _resolve_export_paths(
    spark: SparkSession, folder: str, layout: ExportLayout
) -> list[str]:
    table_path = get_table_path(folder, layout)
    if files.exists(spark, table_path):
        return [table_path]
    paths = [files.join(folder, name) for name in layout.files.values()]
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise MissingInputError(
            f"found neither {table_path} nor {' and '.join(missing_paths)}"
        )
    return paths
