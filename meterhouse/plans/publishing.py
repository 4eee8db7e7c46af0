"""Export data as Feather for single-machine use and report the warehouse's storage savings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    lit,
    octet_length,
    zeroifnull,
)

from meterhouse.functions.delimited import join_fields
from meterhouse.operators.keys import decode_key
from meterhouse.operators.unions import union_all
from meterhouse.plans.staging import clean_consumptions
from meterhouse.plans.warehouse import FACTS, READING_FACT, TABLES, Warehouse
from meterhouse.scratch import resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.layouts import LOOKUP_LAYOUTS, ExportLayout
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable


def export_readings_feather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the staged readings as Feather files and read them back."""
    table = StoredTable(
        spark, files.join(resolve_output_folder(spark, output), "readings"), "feather"
    )
    return table.replace(clean_consumptions(spark, folder))


def decode_readings(warehouse: Warehouse) -> DataFrame:
    """Join the reading fact table to its dimensions, using only the warehouse's stored files."""
    readings = warehouse.read(READING_FACT)
    for name in FACTS[READING_FACT].dimensions:
        dimension = warehouse.read(name)
        foreign_keys = warehouse.table(READING_FACT).read(dimension.columns[:1])
        readings = decode_key(
            readings, dimension, id_column=dimension.columns[0], keys_like=foreign_keys
        )
    return readings.select(
        "acct_nbr", "successor", "ms_meter_nbr", "rate", "rate_name", "energy", "date"
    )


def decode_feather_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the reading fact and its dimensions as Feather, then read them back denormalized."""
    warehouse = Warehouse(spark, output, "feather")
    warehouse.build(folder, [READING_FACT])
    return decode_readings(warehouse)


def compute_delimited_size(raw_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Compute an export's size in bytes as delimited text, without writing it.

    The size includes headers and line endings.
    """
    header = "|".join(map(layout.header, layout.types)) + "\n"
    line = join_fields(col(name) for name in layout.types)
    size_bytes = zeroifnull(F.sum(octet_length(line) + 1)) + len(header.encode()) * len(
        layout.files
    )
    return raw_df.agg(
        lit(layout.name).alias("export"), size_bytes.alias("export_bytes")
    )


def storage_footprint(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Build the warehouse and compare each table's size with that of its source exports.

    A dimension backed by a lookup is compared with that lookup only. Because tables share
    exports, the ``(all)`` row counts each export once and reports the overall saving.
    """
    warehouse = Warehouse(spark, output, file_format)
    loaded_exports = warehouse.build(folder).loaded

    table_sizes = {name: warehouse.table(name).data_bytes() for name in TABLES}
    table_sources = [
        ("(all)", "(all)", sum(table_sizes.values()), layout.name)
        for layout in loaded_exports
    ]
    for name, table in TABLES.items():
        exports = [
            layout for layout in table.exports if layout in LOOKUP_LAYOUTS
        ] or table.exports
        table_sources += [
            (table.layer, name, table_sizes[name], layout.name) for layout in exports
        ]

    schema = "layer string, table_name string, stored_bytes bigint, export string"
    export_sizes = union_all(
        compute_delimited_size(raw_df, layout)
        for layout, raw_df in loaded_exports.items()
    )
    return (
        create_literal_table(spark, table_sources, schema)
        .join(export_sizes, "export")
        .groupBy("layer", "table_name")
        .agg(
            array_join(array_sort(collect_set("export")), ",").alias("exports"),
            F.sum("export_bytes").alias("export_bytes"),
            F.max("stored_bytes").alias("stored_bytes"),
        )
        .withColumn("saved_share", 1 - col("stored_bytes") / col("export_bytes"))
    )


JOBS = [export_readings_feather, decode_feather_warehouse, storage_footprint]
