"""Forecast each meter's latest reading as a baseline for detecting consumption shortfalls."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lag, max_by, median, row_number, when

from meterhouse.models.usage import IDLE_KWH, clamp, compute_seasonal_usage
from meterhouse.plans.selections import (
    SERIES_KEY,
    series_window,
    compute_reading_periods,
)
from meterhouse.plans.staging import load_staged
from meterhouse.sources.layouts import CONSUMPTIONS

MIN_READINGS = 6
# Exponential decay factor: the weight of each reading relative to the next one.
DECAY = 0.85
# The median of the last few readings anchors the level. Readings are clipped to this log-scale
# distance from it, so that neither an outlier nor a previous customer's usage skews the forecast.
ANCHOR_READINGS = 3
ANCHOR_REACH = 0.25


def forecast_meter_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out each meter's latest reading and forecast it as level * seasonal factor * days."""
    ordered_window = series_window()
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_latest = col("age") == 0
    history = (
        compute_reading_periods(
            load_staged(spark, folder, CONSUMPTIONS), "successor", "rate"
        )
        .withColumn("readings", count("*").over(unbounded_window))
        .withColumn("age", col("readings") - row_number().over(ordered_window))
    )
    # To avoid leakage, expose only the latest reading's date and move its energy to ``actual``.
    forward_filled_cols = {
        name: when(is_latest, lag(name).over(ordered_window)).otherwise(col(name))
        for name in ("successor", "rate")
    }
    holdout_cols = {
        "actual": when(is_latest, col("energy")),
        "energy": when(~is_latest, col("energy")),
    }
    periods = compute_seasonal_usage(
        history.withColumns(forward_filled_cols | holdout_cols)
    )

    level = col("log_use") - col("season")
    recent_median = median(when(col("age") <= ANCHOR_READINGS, level))
    anchor = col("anchor")
    weight = when(~is_latest, F.pow(DECAY, "age"))
    weighted_sum = F.sum(
        weight * clamp(level, anchor - ANCHOR_REACH, anchor + ANCHOR_REACH)
    )
    daily_kwh = exp(weighted_sum / F.sum(weight) + max_by("season", "date")) - IDLE_KWH
    return (
        periods.filter(col("readings") >= MIN_READINGS)
        .withColumn("anchor", recent_median.over(Window.partitionBy(*SERIES_KEY)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("date").alias("date"),
            F.max("actual").alias("actual"),
            F.max(when(col("age") == 1, col("energy"))).alias("previous"),
            (daily_kwh * max_by("covered_days", "date")).alias("forecast"),
        )
        .withColumn("forecast", clamp(col("forecast"), 0.0, sys.float_info.max))
    )


JOBS = [forecast_meter_energy]
