"""Rebuild all or part of a stored warehouse and report the changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from meterhouse.concurrency import map_concurrently
from meterhouse.errors import InputError
from meterhouse.operators.unions import union_all
from meterhouse.plans.differences import Members, diff_fact_table
from meterhouse.plans.staging import DEFAULT_RULES, Rules
from meterhouse.plans.warehouse import (
    DIMENSIONS,
    TABLES,
    Warehouse,
    compute_table_stats,
    with_previous_stats,
)
from meterhouse.scratch import materialize, resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.feather import read_feather
from meterhouse.sources.layouts import ExportLayout
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable


def republish_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str | None = None,
) -> DataFrame:
    """Overwrite a published warehouse and report each table's statistics before and after.

    Tables are read as an external tool would read them, using only the path and file format.
    """
    warehouse = Warehouse(spark, output, file_format)
    previous_stats = materialize(
        compute_table_stats(spark, _read_committed_tables(warehouse))
    )
    warehouse.build(folder, rules=rules)
    return with_previous_stats(
        compute_table_stats(spark, _read_committed_tables(warehouse)), previous_stats
    ).select(
        "table_name",
        concat_ws("/", "layer", "table_name").alias("path"),
        "earlier_rows",
        "earlier_id_sum",
        "row_count",
        "id_sum",
    )


def rebuild_sequentially(
    warehouse: Warehouse,
    exports_folder: str,
    table_names: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    corrected: Mapping[ExportLayout, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild the given tables in order and report the outcome for every stored table."""
    if unknown_tables := [name for name in table_names if name not in TABLES]:
        raise InputError(f"the warehouse has no table {', '.join(unknown_tables)}")
    spark = warehouse.spark
    previous_commits = warehouse.commits()
    previous_stats = materialize(compute_table_stats(spark, warehouse.stored()))
    for name in table_names:
        warehouse.build(exports_folder, [name], rules, corrected=corrected)

    outcomes = [
        (
            name,
            "kept" if commit == previous_commits.get(name) else "rebuilt",
            commit.file_format,
        )
        for name, commit in warehouse.commits().items()
    ]
    return (
        create_literal_table(
            spark, outcomes, "table_name string, action string, file_format string"
        )
        .join(
            with_previous_stats(
                compute_table_stats(spark, warehouse.stored()), previous_stats
            ),
            "table_name",
        )
        .select(
            "table_name", "action", "file_format", "earlier_rows", "row_count", "id_sum"
        )
    )


def rebuild_tables(
    spark: SparkSession,
    folder: str,
    output: str,
    tables: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild only the selected tables of a stored warehouse, keeping its file format.

    ``tables`` is a comma-separated list of table names in build order.
    """
    return rebuild_sequentially(
        Warehouse(spark, output), folder, tables.split(","), rules
    )


def diff_warehouses(
    spark: SparkSession, folder: str, newer: str, output: str | None = None
) -> DataFrame:
    """Compare the warehouses in ``folder`` and ``newer`` by content, ignoring surrogate keys.

    Rows that occur more often in one than in the other are decoded and written with their counts
    to ``differences/<table>``.
    """
    old = Warehouse(spark, folder)
    new = Warehouse(spark, newer)
    diff_path = files.join(resolve_output_folder(spark, output), "differences")

    def match_dimension(name: str) -> Members:
        return Members.match(old.read(name), new.read(name))

    dimensions = dict(
        zip(DIMENSIONS, map_concurrently(spark, match_dimension, DIMENSIONS))
    )

    def write_table_diff(name: str) -> DataFrame:
        if name in dimensions:
            differences = dimensions[name].differences()
        else:
            differences = diff_fact_table(old, new, name, dimensions)
        stored_diff = StoredTable(spark, files.join(diff_path, name)).replace(
            differences
        )
        return stored_diff.select(
            lit(name).alias("table_name"), "removed_rows", "added_rows"
        )

    changes_by_table = union_all(
        map_concurrently(spark, write_table_diff, TABLES)
    ).groupBy("table_name")
    totals = changes_by_table.agg(
        *(F.sum(name).alias(name) for name in ("removed_rows", "added_rows"))
    )
    return (
        compute_table_stats(spark, old.stored())
        .join(totals, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name", "row_count - removed_rows AS same_rows", *totals.columns[1:]
        )
    )


def _read_committed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    spark = warehouse.spark
    commits = warehouse.commits()

    def read_table(name: str) -> DataFrame:
        path = warehouse.table(name).folder
        is_feather = commits[name].file_format == "feather"
        return read_feather(spark, [path]) if is_feather else spark.read.parquet(path)

    return dict(zip(commits, map_concurrently(spark, read_table, commits)))


JOBS = [republish_warehouse, rebuild_tables, diff_warehouses]
