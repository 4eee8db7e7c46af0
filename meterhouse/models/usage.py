"""Seasonally adjusted daily usage, shared by the theft and forecast models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    rint,
    stddev_pop,
    when,
)

from meterhouse.operators.joins import lookup_join, materialize_with_stats
from meterhouse.plans.selections import (
    HOLDER_KEY,
    SERIES_KEY,
    of_holders,
    compute_reading_periods,
)
from meterhouse.scratch import materialize

# Offset added to daily kWh before the log transform, to avoid log(0) for idle meters.
IDLE_KWH = 0.05
# Shrinks a tariff's monthly effect towards zero until it has well over this many readings.
SEASON_PRIOR_READINGS = 5
# A reading counts as low if it is about a third or more below its meter's usual level.
LOW_LOG_RATIO = -0.4


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the range ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def compute_seasonal_usage(periods: DataFrame) -> DataFrame:
    """Add daily usage and seasonality to ``compute_reading_periods`` rows with successor and rate.

    ``covered_days`` is the number of days the energy applies to: after a missing reading, the next
    one still covers only one cycle. ``log_use`` is the log of daily usage, and ``usual`` is its
    median per holder and meter. ``season`` is the typical deviation from ``usual`` for that tariff
    and month. Periods with null energy are excluded from the seasonal estimate.
    """
    tenure_window = Window.partitionBy(*SERIES_KEY, "successor")
    cycle_days = median("period_days").over(tenure_window)
    num_cycles = greatest(rint(col("period_days") / cycle_days), lit(1))
    daily_usage = materialize(
        periods.dropna(subset="period_days")
        .withColumn("covered_days", col("period_days") / num_cycles)
        .withColumn("log_use", log(col("energy") / col("covered_days") + IDLE_KWH))
        .withColumn("usual", median("log_use").over(tenure_window))
        .withColumn("month", expr("month(date_sub(date, int(covered_days / 2)))"))
        .drop("previous_date", "period_days")
    )
    deviation = clamp(col("log_use") - col("usual"), -1.0, 1.0)
    seasonal_effects = (
        daily_usage.filter("energy > 0")
        .groupBy("rate", "month")
        .agg((F.sum(deviation) / (count("*") + SEASON_PRIOR_READINGS)).alias("season"))
    )
    seasonal_usage = lookup_join(
        daily_usage, materialize_with_stats(seasonal_effects), ["rate", "month"], "left"
    )
    return seasonal_usage.fillna({"season": 0.0})


def build_usage_features(readings: DataFrame) -> DataFrame:
    """Aggregate usage features per holder, notably the drop and rebound around a theft."""
    periods = compute_seasonal_usage(
        compute_reading_periods(of_holders(readings), "successor", "rate")
    )
    tenure_window = Window.partitionBy(*SERIES_KEY, "successor").orderBy("date")
    residual = col("residual")
    lag_1 = lag(residual).over(tenure_window)
    lag_2 = lag(residual, 2).over(tenure_window)
    lead_1 = lead(residual).over(tenure_window)
    residuals_df = periods.withColumn(
        "residual", clamp(expr("log_use - usual - season"), -2.0, 2.0)
    )
    residuals_df = residuals_df.withColumns(
        {
            "before": lag_1,
            # Compare two readings on each side, so a single outlier isn't taken for a level shift.
            "rise": least(residual, lead_1) - greatest(lag_1, lag_2),
            "fall": least(lag_1, lag_2) - greatest(residual, lead_1),
        }
    )
    has_usage = col("energy") > 0
    return residuals_df.groupBy(*HOLDER_KEY).agg(
        log1p(count("*")).alias("history_length"),
        avg(when(has_usage, col("log_use") - col("season"))).alias("use_level"),
        avg((~has_usage).cast("int")).alias("zero_readings"),
        avg((has_usage & (residual < LOW_LOG_RATIO)).cast("int")).alias("low_readings"),
        stddev_pop(residual).alias("use_spread"),
        avg(F.abs(residual - col("before"))).alias("use_jitter"),
        avg(residual * col("before")).alias("use_persistence"),
        F.max("fall").alias("lasting_drop"),
        F.max("rise").alias("lasting_rebound"),
    )
