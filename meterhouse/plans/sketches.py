"""Approximate aggregations of the readings that shuffle compact sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    trunc,
)

from meterhouse.functions.dates import calendar_year
from meterhouse.operators.profiling import find_heavy_hitters
from meterhouse.plans.selections import filter_valid_readings
from meterhouse.plans.staging import load_staged
from meterhouse.sources.exports import load_export
from meterhouse.sources.layouts import CONSUMPTIONS

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)
HEAVY_HITTER_THRESHOLD = 0.005


def approx_active_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct meters and accounts read per month, per year and overall."""
    metrics = {"meter_count": "ms_meter_nbr", "account_count": "acct_nbr"}
    sketches = [
        hll_sketch_agg(nullif(column, lit("")), HLL_PRECISION_BITS).alias(name)
        for name, column in metrics.items()
    ]
    readings_df = load_staged(spark, folder, CONSUMPTIONS).dropna(subset="date")
    grains_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return (
        readings_df.groupBy(trunc("date", "month").alias("month"))
        .agg(*sketches)
        .selectExpr(f"{grains_expr} AS (grain, period_start)", *metrics)
        .groupBy("grain", "period_start")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics)
        )
    )


def approx_energy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the energy per reading for each tariff and year."""
    estimates = percentile_approx(
        "energy", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        filter_valid_readings(load_staged(spark, folder, CONSUMPTIONS))
        .groupBy("rate", calendar_year("date").alias("reading_year"))
        .agg(
            count("*").alias("reading_count"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, folder: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find the accounts, meters and tariffs that appear in at least ``share`` of all readings."""
    readings_df = load_export(spark, folder, CONSUMPTIONS)
    return find_heavy_hitters(
        readings_df, ["acct_nbr", "ms_meter_nbr", "bs_rate"], share
    )


JOBS = [approx_active_meters, approx_energy_quantiles, approx_heavy_keys]
