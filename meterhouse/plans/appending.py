"""Append a delivery of text files to the stored warehouse, leaving existing rows and ids unchanged."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from meterhouse.concurrency import map_concurrently, run_concurrently
from meterhouse.operators.joins import null_safe_join
from meterhouse.operators.keys import build_new_members
from meterhouse.operators.unions import stack_columns, union_all
from meterhouse.plans.ingest import THEFT_LABELS, ingest_files, quarantine_bad_lines
from meterhouse.plans.staging import load_staged, stage
from meterhouse.plans.warehouse import (
    DIMENSIONS,
    FACTS,
    READING_FACT,
    TABLES,
    Warehouse,
    compute_table_stats,
    with_previous_stats,
)
from meterhouse.scratch import discard, materialize
from meterhouse.sources import files
from meterhouse.sources.layouts import (
    CONSUMPTIONS,
    DELIVERY_LAYOUTS,
    LOOKUP_LAYOUTS,
    TEST,
    ExportLayout,
)
from meterhouse.sources.tables import StoredTable

# Staged columns holding each dimension's natural key. The first is the key's name in the dimension.
KEY_COLUMNS = {
    "accounts": ["acct_nbr"],
    "meters": ["ms_meter_nbr"],
    "methods": ["method"],
    "places": ["place"],
    "powers": ["power_name"],
    "rates": ["rate"],
    "suppliers": ["supplier", "next_supplier"],
    "uses": ["use"],
}
LOCATIONS_TABLE = "factored_locations"
MAX_COPIES_PER_CHUNK = 1 << 16


def extend_dimensions(
    warehouse: Warehouse,
    names: Iterable[str],
    delivery: Mapping[ExportLayout, DataFrame],
    exports_folder: str,
) -> dict[str, DataFrame]:
    """Assign the next surrogate keys to the delivery's new members and return the stored dimensions.

    Member attributes come from the lookup tables in ``exports_folder``. The operation is idempotent.
    """

    def extend_dimension(name: str) -> DataFrame:
        table = warehouse.table(name)
        layouts = DIMENSIONS[name].exports
        keys = KEY_COLUMNS[name]
        stored_df = table.read()
        sources = [delivery[layout] for layout in layouts if layout in delivery]

        def build_members(new_keys_df: DataFrame) -> DataFrame:
            if new_keys_df.isEmpty():
                return stored_df.limit(0)
            source_df = new_keys_df.withColumns({key: col(keys[0]) for key in keys})
            lookups = (
                load_staged(table.spark, exports_folder, layout)
                for layout in layouts
                if layout in LOOKUP_LAYOUTS
            )
            return DIMENSIONS[name].build(source_df, *lookups)

        incoming_keys_df = union_all(stack_columns(df, keys, keys[0]) for df in sources)
        new_members_df = build_new_members(
            stored_df, incoming_keys_df, keys[0], build_members
        )
        return stored_df if new_members_df.isEmpty() else table.append(new_members_df)

    names = list(dict.fromkeys(names))
    return dict(zip(names, map_concurrently(warehouse.spark, extend_dimension, names)))


def append_staged(
    warehouse: Warehouse,
    delivery: Mapping[ExportLayout, DataFrame],
    exports_folder: str,
) -> None:
    """Extend the dimensions, then append the staged delivery rows to the fact tables.

    Lines are deduplicated across loads by file name, content and occurrence count within the file.
    A redelivered file therefore adds nothing, and a corrected one adds only new or changed lines.
    """
    fact_names = [name for name, fact in FACTS.items() if fact.exports[0] in delivery]
    dimension_names = (
        dimension for name in fact_names for dimension in FACTS[name].dimensions
    )
    dimensions_by_name = extend_dimensions(
        warehouse, dimension_names, delivery, exports_folder
    )

    def append_fact(name: str) -> None:
        fact, table = FACTS[name], warehouse.table(name)
        lines_df = delivery[fact.exports[0]]
        dimensions = [dimensions_by_name[dim] for dim in fact.dimensions]
        if name == LOCATIONS_TABLE:
            locations_df = fact.build(lines_df, *dimensions)
            table.append(
                null_safe_join(locations_df, table.read(), locations_df.columns, "anti")
            )
            return

        # Ledger rows are committed only once the fact table records their load id, so a failure
        # between the two writes loses no lines.
        ledger = StoredTable(
            warehouse.spark, files.join(warehouse.folder, "appended_lines", name)
        )
        loads = table.current().notes.get("loads", [])
        load_id = uuid.uuid4().hex
        new_lines_df = materialize(_find_new_lines(lines_df, ledger, loads))
        ledger.append(new_lines_df.select("line", "copies", lit(load_id).alias("load")))
        table.append(
            fact.build(_repeated(new_lines_df), *dimensions),
            {"loads": [*loads, load_id]},
        )
        discard(new_lines_df)

    map_concurrently(warehouse.spark, append_fact, fact_names)


def append_delivery(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append a delivery's readings, records, contracts, requests and thefts to the warehouse.

    ``delivery`` defaults to the exports folder. Missing warehouse tables are first built from the
    exports, and rejected lines are written under ``quarantine``. Returns each table's row count
    before and after the load.
    """
    warehouse = Warehouse(spark, output)
    delivery_folder = delivery or folder
    _, staged, _ = run_concurrently(
        spark,
        lambda: warehouse.read_or_build(folder, list(TABLES)),
        lambda: _stage_delivery(warehouse, delivery_folder, DELIVERY_LAYOUTS),
        lambda: quarantine_bad_lines(spark, delivery_folder, warehouse.folder),
    )
    previous_stats_df = materialize(compute_table_stats(spark, warehouse.stored()))
    append_staged(warehouse, staged, folder)
    stats_df = with_previous_stats(
        compute_table_stats(spark, warehouse.stored()), previous_stats_df
    )
    return stats_df.select("table_name", "earlier_rows", "row_count", "id_sum")


def append_delivered_readings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append only a delivery's valid reading lines and return the reading fact table.

    ``delivery`` defaults to the exports folder. If the reading fact table does not exist yet, it
    is first built from the exports.
    """
    warehouse = Warehouse(spark, output)
    _, staged = run_concurrently(
        spark,
        lambda: warehouse.read_or_build(folder, [READING_FACT]),
        lambda: _stage_delivery(warehouse, delivery or folder, [CONSUMPTIONS]),
    )
    append_staged(warehouse, staged, folder)
    return warehouse.read(READING_FACT)


def _stage_delivery(
    warehouse: Warehouse, delivery_folder: str, layouts: Sequence[ExportLayout]
) -> dict[ExportLayout, DataFrame]:
    """Ingest and stage delivered rows as part of the test split, so no repair rules apply."""

    def stage_layout(layout: ExportLayout) -> DataFrame:
        typed_df = ingest_files(
            warehouse.spark, delivery_folder, layout, warehouse.folder
        )
        raw_df = typed_df.withColumnsRenamed(
            {label: name for name, label in THEFT_LABELS.items()}
        )
        return stage(raw_df.withColumn("file_split", lit(TEST)), layout).drop(
            "line_no", "file_row"
        )

    return dict(zip(layouts, map_concurrently(warehouse.spark, stage_layout, layouts)))


def _find_new_lines(
    lines_df: DataFrame, ledger: StoredTable, loads: Sequence[str]
) -> DataFrame:
    """Return distinct lines with the number of ``copies`` not yet appended by earlier loads."""
    line_json = to_json(struct(*lines_df.columns))
    counts_df = lines_df.groupBy(*lines_df.columns).agg(count("*").alias("copies"))
    counts_df = counts_df.withColumn("line", unhex(md5(line_json)))
    if not loads:
        return counts_df
    committed_df = ledger.read().filter(col("load").isin(loads))
    loaded_counts_df = committed_df.groupBy("line").agg(F.sum("copies").alias("done"))
    remaining = col("copies") - zeroifnull("done")
    return (
        counts_df.join(loaded_counts_df, "line", "left")
        .withColumn("copies", remaining)
        .filter("copies > 0")
    )


def _repeated(lines_df: DataFrame) -> DataFrame:
    """Repeat each line ``copies`` times, exploding in two steps to keep the arrays small."""
    chunks_df = lines_df.withColumn(
        "run", expr(f"explode(sequence(1, copies, {MAX_COPIES_PER_CHUNK}))")
    )
    chunk_end = least("copies", col("run") + MAX_COPIES_PER_CHUNK - 1)
    return chunks_df.withColumn("copy", explode(sequence("run", chunk_end)))


JOBS = [append_delivery, append_delivered_readings]
