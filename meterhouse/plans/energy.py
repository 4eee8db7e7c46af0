"""Reports on metered energy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    equal_null,
    explode,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    last,
    last_day,
    lead,
    least,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.dates import calendar_year, first_day_of_month, epoch_month
from meterhouse.functions.values import is_non_empty, is_finite
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import lookup_join, null_safe_join
from meterhouse.operators.skew import HotKeys, apply_by_key_skew
from meterhouse.plans.selections import (
    HOLDER_KEY,
    SERIES_KEY,
    series_window,
    get_latest_versions,
    filter_keyed_readings,
    compute_reading_periods,
    filter_valid_readings,
)
from meterhouse.plans.staging import load_all_staged, load_staged
from meterhouse.scratch import materialize
from meterhouse.sources.layouts import CONSUMPTIONS, RECORDS


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate energy by year, usage class and tariff, with subtotals.

    ``depth`` is the number of grouping columns. A holder with several records is counted once,
    under its smallest use code.
    """
    readings_df, records_df = load_all_staged(spark, folder, CONSUMPTIONS, RECORDS)
    yearly_df = (
        filter_valid_readings(readings_df)
        .groupBy(*HOLDER_KEY, "rate", calendar_year("date").alias("reading_year"))
        .agg(count("*").alias("readings"), F.sum("energy").alias("energy"))
    )
    uses_df = records_df.groupBy(*HOLDER_KEY).agg(F.min("use").alias("use"))
    rollup_columns = ["reading_year", "use", "rate"]
    return (
        null_safe_join(yearly_df, uses_df, HOLDER_KEY, "left")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id()))
            .cast("bigint")
            .alias("depth"),
            F.sum("readings").alias("reading_count"),
            count_distinct("acct_nbr").alias("account_count"),
            F.sum("energy").alias("energy"),
        )
        .select("depth", *rollup_columns, "reading_count", "account_count", "energy")
    )


def reading_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with the period since the meter's previous reading and its daily average."""
    periods_df = compute_reading_periods(load_staged(spark, folder, CONSUMPTIONS))
    return periods_df.withColumn("daily_energy", col("energy") / col("period_days"))


def estimate_faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Impute null, negative and non-finite energy values in each meter's series.

    The estimate is the period length times the average daily usage over the nearest measured period
    on each side. ``quality`` is ``measured``, ``estimated``, or ``missing`` if no estimate is possible.
    """
    readings_df = filter_keyed_readings(load_staged(spark, folder, CONSUMPTIONS))
    period_days = datediff("date", lag("date").over(series_window())).cast("bigint")
    valid_energy = when(is_finite("energy") & (col("energy") >= 0), col("energy"))
    series_df = get_latest_versions(readings_df, SERIES_KEY, ["energy"])
    series_df = series_df.withColumns(
        {"period_days": period_days, "energy": valid_energy}
    )

    measured_period = expr(
        "if(isnotnull(energy + period_days), struct(energy, period_days), NULL)"
    )
    descending_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    neighbors = [
        last(measured_period, ignorenulls=True).over(window)
        for window in (series_window(), descending_window)
    ]
    neighbor_energy = sum(zeroifnull(neighbor.energy) for neighbor in neighbors)
    neighbor_days = sum(zeroifnull(neighbor.period_days) for neighbor in neighbors)
    return series_df.withColumn(
        "estimate", try_divide(col("period_days") * neighbor_energy, neighbor_days)
    ).select(
        *SERIES_KEY,
        "date",
        "period_days",
        coalesce("energy", "estimate").alias("energy"),
        when(isnotnull("energy"), "measured")
        .when(isnotnull("estimate"), "estimated")
        .otherwise("missing")
        .alias("quality"),
    )


def prorate_energy_by_month(periods_df: DataFrame) -> DataFrame:
    """Prorate each period's energy evenly over its days and sum by account and month."""
    period_start = date_add("previous_date", 1)
    months = sequence(epoch_month(period_start), epoch_month("date"))
    overlap_end = least("date", last_day("month_start"))
    prorated_energy = col("energy") * col("days") / col("period_days")
    return (
        periods_df.dropna(subset="previous_date")
        .withColumn("month", explode(months))
        .withColumn("month_start", first_day_of_month("month"))
        .withColumn(
            "days", datediff(overlap_end, greatest(period_start, "month_start")) + 1
        )
        .groupBy("acct_nbr", "month_start")
        .agg(F.sum("days").alias("meter_days"), F.sum(prorated_energy).alias("energy"))
    )


def monthly_prorated_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Resample irregular readings to energy per account and calendar month.

    Exploding readings into months multiplies the row count, so regular accounts are partitioned by
    account first to avoid shuffling the exploded rows. Hot accounts are partitioned by meter instead.
    """
    readings_df = filter_keyed_readings(
        filter_valid_readings(load_staged(spark, folder, CONSUMPTIONS))
    )
    return apply_by_key_skew(
        readings_df,
        HotKeys.find(readings_df, ["acct_nbr"]),
        lambda df: prorate_energy_by_month(
            compute_reading_periods(df, hot=HotKeys(SERIES_KEY), gather_by=["acct_nbr"])
        ),
        lambda df: prorate_energy_by_month(compute_reading_periods(df)),
    )


def tariff_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter's consecutive runs of the same tariff, each valid until the next run starts."""
    readings_df = load_staged(spark, folder, CONSUMPTIONS).filter(is_non_empty("rate"))
    window = series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = (
        get_latest_versions(filter_keyed_readings(readings_df), SERIES_KEY, ["rate"])
        .withColumns(
            {
                "continues": equal_null(lag("rate").over(window), "rate"),
                "remaining": count("*").over(unbounded_window)
                - row_number().over(window)
                + 1,
            }
        )
        .filter("NOT continues")
    )
    return run_starts_df.select(
        *SERIES_KEY,
        col("date").alias("valid_from"),
        lead("date").over(window).alias("valid_to"),
        "rate",
        (col("remaining") - lead("remaining", default=0).over(window)).alias(
            "reading_count"
        ),
    )


def account_meter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components linked, directly or transitively, by shared meters."""
    readings_df = load_staged(spark, folder, CONSUMPTIONS).filter(
        is_non_empty("acct_nbr")
    )
    account_meters_df = materialize(readings_df.select(*SERIES_KEY).distinct())
    metered_df = account_meters_df.filter(is_non_empty("ms_meter_nbr"))
    # Link each account to the meter's smallest account (its anchor) to avoid all-pairs edges.
    anchors_df = metered_df.groupBy("ms_meter_nbr").agg(
        F.min("acct_nbr").alias("anchor")
    )
    edges_df = lookup_join(metered_df, anchors_df, ["ms_meter_nbr"]).select(
        "acct_nbr", "anchor"
    )
    components_df = connected_components(edges_df).toDF("acct_nbr", "component")

    # Count each meter only at its anchor, so that a group's meter count is a simple sum.
    anchor_meters_df = anchors_df.selectExpr("anchor AS acct_nbr", "1 AS meters")
    meter_counts_df = account_meters_df.selectExpr("acct_nbr", "0 AS meters").union(
        anchor_meters_df
    )
    accounts_df = meter_counts_df.groupBy("acct_nbr").agg(
        F.sum("meters").alias("meters")
    )
    members_df = materialize(
        accounts_df.join(components_df, "acct_nbr", "left").withColumn(
            "component", coalesce("component", "acct_nbr")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("acct_nbr").alias("group_account"),
        count("*").alias("account_count"),
        F.sum("meters").alias("meter_count"),
    )
    return lookup_join(members_df, groups_df, ["component"]).drop("component", "meters")


JOBS = [
    energy_rollup,
    reading_intervals,
    estimate_faulty_readings,
    monthly_prorated_energy,
    tariff_history,
    account_meter_groups,
]
