"""Reports on service requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    every,
    expr,
    lag,
    when,
)

from meterhouse.functions.dates import calendar_year
from meterhouse.operators.periods import period_join
from meterhouse.plans.selections import HOLDER_KEY, SERIES_KEY, compute_reading_periods
from meterhouse.plans.staging import load_all_staged, load_staged
from meterhouse.sources.layouts import CONSUMPTIONS, REQUESTS

DISCONNECTION = "discon"
RECONNECTION = "recon"


def request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request counts, completion counts and turnaround days by request type and year."""
    duration_days = datediff("enddate", "startdate")
    # An exact percentile keeps one counter per distinct duration, so the date range bounds memory.
    percentile_template = "bigint(percentile_disc({}) WITHIN GROUP (ORDER BY days))"
    return (
        load_staged(spark, folder, REQUESTS)
        .dropna(subset="startdate")
        .withColumn("days", when(col("status") & (duration_days >= 0), duration_days))
        .groupBy("type", calendar_year("startdate").alias("request_year"))
        .agg(
            count("*").alias("request_count"),
            count_if("status").alias("completed_count"),
            avg("days").alias("mean_days"),
            expr(percentile_template.format(0.5)).alias("median_days"),
            expr(percentile_template.format(0.9)).alias("p90_days"),
        )
    )


def request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily opened and closed counts and the running backlog for each request type."""
    backlog_window = Window.partitionBy("type").orderBy("event_date")
    return (
        load_staged(spark, folder, REQUESTS)
        .filter("startdate <= ifnull(enddate, startdate)")
        .selectExpr(
            "type", "stack(2, startdate, true, enddate, false) AS (event_date, opens)"
        )
        .dropna(subset="event_date")
        .groupBy("type", "event_date")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(backlog_window)
        )
    )


def disconnections(requests: DataFrame) -> DataFrame:
    """Return the period from each completed disconnection to the holder's next connection event.

    A connection event is a completed disconnection or reconnection. ``restored`` is the date of
    the next reconnection. A reconnection on the same day cancels a disconnection.
    """
    events_df = (
        requests.filter(col("status") & col("type").isin(DISCONNECTION, RECONNECTION))
        .dropna(subset=[*HOLDER_KEY, "enddate"])
        .groupBy(*HOLDER_KEY, col("enddate").alias("day"))
        .agg(every(col("type") == DISCONNECTION).alias("off"))
    )
    desc_window = Window.partitionBy(*HOLDER_KEY).orderBy(desc("day"))
    periods_df = events_df.select(
        *HOLDER_KEY,
        "off",
        col("day").alias("startdate"),
        lag("day").over(desc_window).alias("enddate"),
        F.min(when(~col("off"), col("day"))).over(desc_window).alias("restored"),
    )
    return periods_df.filter("off").drop("off")


def readings_while_disconnected(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with positive energy whose entire period falls within a disconnection."""
    readings_df, requests_df = load_all_staged(spark, folder, CONSUMPTIONS, REQUESTS)
    usage_df = compute_reading_periods(readings_df, "successor").filter("energy > 0")
    disconnections_df = disconnections(requests_df)
    dates_df = readings_df.withColumnRenamed("date", "previous_date")
    return (
        period_join(
            usage_df, disconnections_df, HOLDER_KEY, "previous_date", days_like=dates_df
        )
        .filter("restored IS NULL OR restored > date")
        .withColumnRenamed("startdate", "cut_date")
        .select(*SERIES_KEY, "date", "successor", "previous_date", "cut_date", "energy")
    )


JOBS = [request_turnaround, request_backlog, readings_while_disconnected]
