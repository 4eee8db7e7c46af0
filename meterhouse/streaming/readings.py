"""Streaming jobs for meter readings.

Readings arrive up to twenty months late and can be corrected at any time, so these jobs use no
watermark and never drop late data. Each call processes all available files and returns the stored
table. Later calls with the same ``output`` process only new files.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    transform,
)

from meterhouse.operators.joins import null_safe_join
from meterhouse.operators.keys import build_new_members
from meterhouse.operators.skew import HotKeys
from meterhouse.plans import dimensions
from meterhouse.plans.appending import extend_dimensions
from meterhouse.plans.facts import encode_readings, extract_reading_keys
from meterhouse.plans.selections import (
    HOLDER_KEY,
    SERIES_KEY,
    get_latest_versions,
    filter_keyed_readings,
    filter_valid_readings,
)
from meterhouse.plans.warehouse import FACTS, READING_FACT, Warehouse
from meterhouse.scratch import discard, materialize
from meterhouse.sources.layouts import CONSUMPTIONS
from meterhouse.streaming.feeds import (
    MAX_FILES_PER_BATCH,
    process_available_batches,
    read_staged_stream,
    with_first_seen_flag,
)
from meterhouse.streaming.sinks import BatchSink

STALLED_ZERO_READINGS = 3

FACT_SCHEMA = (
    "file_split string, file_row bigint, account_id bigint, successor bigint, rate_id bigint,"
    " meter_id bigint, energy double, date date"
)
METER_SCHEMA = (
    "ms_meter_nbr string, meter_id bigint, reading_count bigint, first_date date"
)
MONTH_SCHEMA = "month_start date, rate string, reading_count bigint, energy double"
STATE_SCHEMA = (
    "acct_nbr string, ms_meter_nbr string, last_date date, last_energy double, zero_run bigint,"
    " stalled boolean,"
    " history array<struct<date: date, energy: double, file_split: string, file_row: bigint>>"
)


def stream_fact_consumptions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Append new readings to a fact table, with surrogate keys from the dimensions in ``output``.

    Missing dimensions are built first. Existing surrogate keys never change; a new natural key is
    assigned the next available id before its readings are written.
    """
    warehouse = Warehouse(spark, output)
    dimension_names = FACTS[READING_FACT].dimensions
    warehouse.read_or_build(folder, dimension_names)
    dimension_versions = warehouse.numberings(READING_FACT)
    sink = BatchSink(
        spark,
        warehouse.folder,
        "streamed_consumptions",
        FACT_SCHEMA,
        numberings=dimension_versions,
    )
    cleanup_stack = ExitStack()

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        # A batch needs its keys until it is written, so release them when the next batch starts.
        cleanup_stack.close()
        keys_df = extract_reading_keys(batch_df)
        cleanup_stack.callback(discard, keys_df)
        dimension_dfs = extend_dimensions(
            warehouse, dimension_names, {CONSUMPTIONS: keys_df}, folder
        )
        return encode_readings(batch_df, *dimension_dfs.values(), keys=keys_df)

    with cleanup_stack:
        return process_available_batches(
            read_staged_stream(spark, folder, CONSUMPTIONS, files_per_batch),
            sink,
            encode_batch,
        )


def stream_meter_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of all meters seen so far, assigning each new one a stable sequential id."""
    key_columns = ["ms_meter_nbr"]
    sink = BatchSink(
        spark,
        output,
        "streamed_meters",
        METER_SCHEMA,
        key_columns,
        id_column="meter_id",
    )

    def assign_meter_ids(batch_df: DataFrame) -> DataFrame:
        updates_df = materialize(batch_df)
        existing_ids_df = materialize(
            sink.read(matching=updates_df).select("meter_id", *key_columns)
        )
        new_ids_df = build_new_members(
            existing_ids_df, updates_df, *key_columns, dimensions.meters, sink.next_id()
        )
        result_df = materialize(
            null_safe_join(
                updates_df, existing_ids_df.unionByName(new_ids_df), key_columns
            )
        )
        discard(updates_df, existing_ids_df)
        return result_df

    meters_df = (
        read_staged_stream(spark, folder, CONSUMPTIONS, files_per_batch)
        .groupBy(*key_columns)
        .agg(count("*").alias("reading_count"), F.min("date").alias("first_date"))
    )
    return process_available_batches(meters_df, sink, assign_meter_ids)


def stream_monthly_energy(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly energy totals per tariff, deduplicating re-sent readings."""
    key_columns = ["month_start", "rate"]
    sink = BatchSink(spark, output, "monthly_energy", MONTH_SCHEMA, key_columns)

    def update_totals(batch_df: DataFrame) -> DataFrame:
        new_readings_df = batch_df.filter("is_first").selectExpr(
            "trunc(date, 'month') AS month_start",
            "rate",
            "1L AS reading_count",
            "energy",
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("reading_count", "energy")]
        return (
            new_readings_df.unionByName(sink.read())
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        )

    readings_df = filter_valid_readings(
        read_staged_stream(spark, folder, CONSUMPTIONS, files_per_batch)
    )
    # State store keys are compared as bytes, so normalise -0.0 to 0.0.
    abs_energy = F.abs("energy").alias("energy")
    dedup_keys_df = readings_df.select(
        *HOLDER_KEY, "ms_meter_nbr", "rate", "date", abs_energy
    )
    return process_available_batches(
        with_first_seen_flag(dedup_keys_df), sink, update_totals
    )


def stream_meter_state(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each meter's latest reading, flagging it ``stalled`` after three consecutive zeros.

    A correction can change any earlier reading to zero, so each meter's stored row also includes
    its history, with one entry per reading date.
    """
    sink = BatchSink(spark, output, "meter_state", STATE_SCHEMA, SERIES_KEY)
    history_fields = ["date", "energy", "file_split", "file_row"]

    def update_meter_states(batch_df: DataFrame) -> DataFrame:
        existing_df = sink.read(matching=batch_df)
        versions_df = batch_df.unionByName(
            existing_df.select(*SERIES_KEY, inline("history"))
        )
        history_desc = sort_array(collect_list(struct(*history_fields)), asc=False)
        return (
            get_latest_versions(
                versions_df,
                SERIES_KEY,
                history_fields[1:],
                HotKeys.find(batch_df, SERIES_KEY),
            )
            .groupBy(*SERIES_KEY)
            .agg(history_desc.alias("history"))
            .withColumns(_build_meter_state(col("history")))
        )

    readings_df = filter_valid_readings(
        read_staged_stream(spark, folder, CONSUMPTIONS, files_per_batch)
    )
    return process_available_batches(
        filter_keyed_readings(readings_df).select(*SERIES_KEY, *history_fields),
        sink,
        update_meter_states,
    ).drop("history")


def _build_meter_state(history_desc: Column) -> dict[str, Column]:
    has_consumption = transform(history_desc["energy"], lambda energy: energy > 0)
    zero_run = array_position(array_append(has_consumption, True), True) - 1
    return {
        "last_date": history_desc[0]["date"],
        "last_energy": history_desc[0]["energy"],
        "zero_run": zero_run,
        "stalled": zero_run >= STALLED_ZERO_READINGS,
    }


JOBS = [
    stream_fact_consumptions,
    stream_meter_ids,
    stream_monthly_energy,
    stream_meter_state,
]
