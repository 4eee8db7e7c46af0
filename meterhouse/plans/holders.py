"""Analyst-facing tables: per-holder features, train/test drift and numbered readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    every,
    lit,
    nullif,
    stddev_pop,
    try_divide,
    when,
)

from meterhouse.functions.values import finite, is_finite
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import (
    with_dense_ids,
    nulls_first,
    nulls_last,
    with_running_totals,
)
from meterhouse.plans.selections import (
    HOLDER_KEY,
    LINEAGE_COLUMNS,
    of_holders,
    filter_valid_readings,
    with_theft_flag,
)
from meterhouse.plans.service import DISCONNECTION
from meterhouse.plans.staging import load_all_staged
from meterhouse.sources.exports import load_export, load_exports
from meterhouse.sources.layouts import CONSUMPTIONS, DELIVERY_LAYOUTS, RECORDS, TRAIN
from meterhouse.sources.literals import create_literal_table

COMPARED_RECORD_COLUMNS = ["contract_capacity", "acct_wgs84_x", "acct_wgs84_y"]
COMPARED_READING_COLUMNS = ["css_ms_hs_use"]


def holder_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all five exports per holder with a record. Test holders get a null label."""
    readings, records, contracts, requests, thefts = map(
        of_holders, load_all_staged(spark, folder, *DELIVERY_LAYOUTS)
    )
    holders = records.groupBy(*HOLDER_KEY).agg(
        every(col("file_split") != TRAIN).alias("test"),
        F.max(finite("capacity")).alias("capacity"),
    )
    labelled = with_theft_flag(holders, thefts, HOLDER_KEY).select(
        *HOLDER_KEY, "test", when(~col("test"), col("theft")).alias("theft"), "capacity"
    )
    usage_stats = (
        filter_valid_readings(readings)
        .groupBy(*HOLDER_KEY)
        .agg(
            count("*").alias("reading_count"),
            count_if(col("energy") == 0).alias("zero_count"),
            count_distinct(nullif("ms_meter_nbr", lit(""))).alias("meter_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg("energy").alias("energy_mean"),
            stddev_pop("energy").alias("energy_stddev"),
        )
    )
    request_stats = requests.groupBy(*HOLDER_KEY).agg(
        count("*").alias("request_count"),
        count_if(col("type") == DISCONNECTION).alias("discon_count"),
    )
    supplier_stats = contracts.groupBy(*HOLDER_KEY).agg(
        count_distinct("supplier").alias("supplier_count")
    )

    features = labelled
    for stats in (usage_stats, request_stats, supplier_stats):
        features = features.join(stats, HOLDER_KEY, "left")
    return features.fillna(
        0, [name for name in features.columns if name.endswith("_count")]
    )


def compute_ks_distances(samples: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance for each ``column_name``.

    Each row of ``samples`` must also have a ``value`` and a boolean ``train`` flag.
    """
    histogram = (
        samples.filter(is_finite("value"))
        .groupBy("column_name", "value")
        .agg(count_if("train").alias("train"), count_if(~samples.train).alias("test"))
    )
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "test_so_far", "test_total"
    )
    return (
        with_running_totals(
            histogram, ["column_name"], nulls_last("value"), ["train", "test"]
        )
        .groupBy("column_name")
        .agg(
            F.sum("train").alias("train_count"),
            F.sum("test").alias("test_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )


def split_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure train/test distribution drift in capacities, coordinates and readings.

    Each reading inherits the split of its holder's record, as only that split label is reliable.
    """
    records, readings = load_exports(spark, folder, [RECORDS, CONSUMPTIONS])
    records = records.withColumn("train", col("file_split") == TRAIN)
    holder_splits = (
        records.dropna(subset=HOLDER_KEY)
        .groupBy(*HOLDER_KEY)
        .agg(F.max("train").alias("train"))
    )
    readings_with_split = lookup_join(
        readings.select(*HOLDER_KEY, *COMPARED_READING_COLUMNS),
        holder_splits,
        HOLDER_KEY,
    )
    samples = records.unpivot(
        "train", COMPARED_RECORD_COLUMNS, "column_name", "value"
    ).union(
        readings_with_split.unpivot(
            "train", COMPARED_READING_COLUMNS, "column_name", "value"
        )
    )
    column_names = [
        (name,) for name in COMPARED_RECORD_COLUMNS + COMPARED_READING_COLUMNS
    ]
    return (
        create_literal_table(spark, column_names, "column_name string")
        .join(compute_ks_distances(samples), "column_name", "left")
        .fillna(0, ["train_count", "test_count"])
    )


def number_sorted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign zero-based reading ids by holder and date, so each holder's ids are contiguous."""
    readings = load_export(spark, folder, CONSUMPTIONS).select(
        *LINEAGE_COLUMNS, *HOLDER_KEY, "measurement_date"
    )
    sort_order = [
        *nulls_last(*HOLDER_KEY),
        *nulls_first("measurement_date", *LINEAGE_COLUMNS),
    ]
    return with_dense_ids(readings, sort_order, "reading_id").select(
        *readings.columns, "reading_id"
    )


JOBS = [holder_features, split_drift, number_sorted_readings]
