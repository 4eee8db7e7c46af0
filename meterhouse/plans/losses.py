"""Reports on detected theft and on consumption patterns that suggest undetected theft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    grouping_id,
    lag,
    row_number,
    try_divide,
    when,
)

from meterhouse.functions.dates import calendar_year
from meterhouse.functions.values import finite
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import exact_medians
from meterhouse.operators.skew import HotKeys, preaggregate_hot_keys
from meterhouse.plans.selections import (
    HOLDER_KEY,
    of_holders,
    filter_valid_readings,
    with_theft_flag,
)
from meterhouse.plans.staging import (
    NO_FILLER_RULES,
    load_all_staged,
    load_staged,
    stage_thefts,
)
from meterhouse.scratch import materialize
from meterhouse.sources.exports import load_export
from meterhouse.sources.layouts import CONSUMPTIONS, RECORDS, THEFTS, TRAIN

COMPARISON_WINDOW_DAYS = 365
PEER_GROUP_KEY = ["use", "power_name"]
MIN_PEERS = 5


def theft_losses_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Total cases and stolen energy by method, place and year, with every subtotal.

    ``rolled_up`` adds 4, 2 and 1 for method, place and year if the row sums over them.
    """
    cases = stage_thefts(load_export(spark, folder, THEFTS).distinct(), NO_FILLER_RULES)
    cube_columns = ["method", "place", "found_year"]
    return (
        cases.withColumn("found_year", calendar_year("date"))
        .cube(*cube_columns)
        .agg(
            grouping_id().cast("bigint").alias("rolled_up"),
            count("*").alias("case_count"),
            F.sum(finite("energy")).alias("energy"),
        )
        .select("rolled_up", *cube_columns, "case_count", "energy")
    )


def theft_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the theft rate of train-split holders by usage class, connection class and voltage.

    ``lift`` is the segment's rate divided by the rate across all train-split holders.
    """
    records, thefts = load_all_staged(spark, folder, RECORDS, THEFTS)
    train = of_holders(records).filter(col("file_split") == TRAIN)
    theft_rate = avg(col("theft").cast("int"))
    overall_rate = (
        with_theft_flag(train.select(*HOLDER_KEY).distinct(), thefts, HOLDER_KEY)
        .agg(theft_rate)
        .scalar()
    )
    segments = train.unpivot(
        HOLDER_KEY, ["use", "power_name", "voltage"], "attribute", "segment"
    )
    return (
        with_theft_flag(segments.distinct(), thefts, HOLDER_KEY)
        .groupBy("attribute", "segment")
        .agg(count("*").alias("holder_count"), count_if("theft").alias("theft_count"))
        .withColumn("theft_rate", col("theft_count") / col("holder_count"))
        .withColumn("lift", try_divide("theft_rate", overall_rate))
    )


def theft_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each holder's mean reading in the year before and after its first detected theft."""
    thefts, readings = load_all_staged(
        spark, folder, THEFTS, CONSUMPTIONS, rules=NO_FILLER_RULES
    )
    first_detections = (
        of_holders(thefts)
        .groupBy(*HOLDER_KEY)
        .agg(F.min("date").alias("found_date"))
        .dropna()
    )
    days_since_detection = datediff("date", "found_date")
    energy_before = when(
        days_since_detection.between(1 - COMPARISON_WINDOW_DAYS, 0), col("energy")
    )
    energy_after = when(
        days_since_detection.between(1, COMPARISON_WINDOW_DAYS), col("energy")
    )
    matched_readings = lookup_join(
        filter_valid_readings(readings).select(*HOLDER_KEY, "date", "energy"),
        first_detections,
        HOLDER_KEY,
    )
    return (
        matched_readings.unionByName(first_detections, allowMissingColumns=True)
        .groupBy(*HOLDER_KEY, "found_date")
        .agg(
            count(energy_before).alias("count_before"),
            avg(energy_before).alias("mean_before"),
            count(energy_after).alias("count_after"),
            avg(energy_after).alias("mean_after"),
        )
        .withColumn("rebound", try_divide("mean_after", "mean_before"))
    )


def consumption_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find the years in which a holder's mean reading fell by more than half year over year."""
    year_window = Window.partitionBy(*HOLDER_KEY).orderBy("reading_year")
    is_consecutive = lag("reading_year").over(year_window) == col("reading_year") - 1
    return (
        of_holders(filter_valid_readings(load_staged(spark, folder, CONSUMPTIONS)))
        .groupBy(*HOLDER_KEY, calendar_year("date").alias("reading_year"))
        .agg(avg("energy").alias("mean_energy"), count("*").alias("readings"))
        .filter("readings >= 2")
        .withColumn(
            "previous_mean", when(is_consecutive, lag("mean_energy").over(year_window))
        )
        .filter("mean_energy < previous_mean / 2")
        .withColumn("ratio", col("mean_energy") / col("previous_mean"))
        .drop("readings")
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute each holder's mean ``daily_energy`` between its first and last reading dates.

    Holders with only one reading date are excluded.
    """

    def sum_by_day(hot_rows: DataFrame) -> DataFrame:
        return hot_rows.groupBy(*HOLDER_KEY, "date").agg(
            F.sum("energy").alias("energy")
        )

    valid_readings = of_holders(filter_valid_readings(readings)).select(
        *HOLDER_KEY, "date", "energy"
    )
    elapsed_days = datediff(F.max("date"), F.min("first_date"))
    return (
        preaggregate_hot_keys(
            valid_readings, HotKeys.find(valid_readings, HOLDER_KEY), sum_by_day
        )
        .withColumn("first_date", F.min("date").over(Window.partitionBy(*HOLDER_KEY)))
        .filter("date > first_date")
        .groupBy(*HOLDER_KEY)
        .agg((F.sum("energy") / elapsed_days).alias("daily_energy"))
    )


def peer_low_consumers(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Rank the holders that use less than half the median of their usage and connection class."""
    readings, records = load_all_staged(spark, folder, CONSUMPTIONS, RECORDS)
    holder_classes = records.select(*HOLDER_KEY, *PEER_GROUP_KEY).distinct()
    peers = materialize(holder_classes.join(compute_daily_energy(readings), HOLDER_KEY))
    medians = materialize(
        exact_medians(peers, PEER_GROUP_KEY, "daily_energy")
        .filter(col("size") >= MIN_PEERS)
        .select(*PEER_GROUP_KEY, col("median").alias("peer_median"))
    )
    # Spark applies the per-group limit before the shuffle, so a large peer group does not cause skew.
    rank_window = Window.partitionBy(*PEER_GROUP_KEY).orderBy(
        "daily_energy", *HOLDER_KEY
    )
    return (
        lookup_join(
            peers, medians, PEER_GROUP_KEY, where=expr("daily_energy < peer_median / 2")
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
        .withColumn("peer_rank", col("rank").cast("bigint"))
        .select(
            *PEER_GROUP_KEY, "peer_rank", *HOLDER_KEY, "daily_energy", "peer_median"
        )
    )


JOBS = [
    theft_losses_cube,
    theft_rate_by_segment,
    theft_before_after,
    consumption_drops,
    peer_low_consumers,
]
