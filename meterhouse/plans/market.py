"""Supplier reports: energy supplied, market share and customer switching."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    median,
    sequence,
    trunc,
)

from meterhouse.functions.dates import calendar_year, first_day_of_month, epoch_month
from meterhouse.operators.periods import flatten_periods, period_join
from meterhouse.plans.selections import (
    HOLDER_KEY,
    of_holders,
    filter_signed_contracts,
    filter_valid_readings,
)
from meterhouse.plans.staging import load_all_staged, load_staged
from meterhouse.sources.layouts import CONSUMPTIONS, REPRESENTATIONS


def supplier_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings by month and by the supplier active on the reading date (null if none).

    If contracts overlap, the latest start date takes precedence, so no reading is counted twice.
    """
    readings, contracts = load_all_staged(spark, folder, CONSUMPTIONS, REPRESENTATIONS)
    readings = filter_valid_readings(readings).select(*HOLDER_KEY, "date", "energy")
    supply_periods = flatten_periods(
        filter_signed_contracts(contracts).dropna(subset=HOLDER_KEY),
        HOLDER_KEY,
        "supplier",
    )
    return (
        period_join(readings, supply_periods, HOLDER_KEY, "date", "left")
        .groupBy("supplier", trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("reading_count"), F.sum("energy").alias("energy"))
    )


def supplier_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count each supplier's holders on the first of each month, up to the latest contract start.

    Each contract becomes a +1 and a -1 delta instead of being exploded into one row per month.
    The holder counts are the running sums of those deltas.
    """
    contracts = filter_signed_contracts(
        of_holders(load_staged(spark, folder, REPRESENTATIONS))
    )
    end_month = lit(contracts.agg(epoch_month(F.max("startdate")) + 1).first()[0]).cast(
        "int"
    )
    intervals = contracts.groupBy(
        *HOLDER_KEY, "supplier", _ceil_month_index("startdate").alias("opens")
    ).agg(F.max(least(_ceil_month_index("enddate"), end_month)).alias("closes"))

    # Trim each interval's overlap with earlier ones so that a holder counts once per supplier.
    holder_window = Window.partitionBy(*HOLDER_KEY, "supplier").orderBy("opens")
    previous_max_end = F.max("closes").over(
        holder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        intervals.withColumn("opens", greatest("opens", previous_max_end))
        .filter("opens < closes")
        .selectExpr("supplier", "stack(2, opens, 1, closes, -1) AS (month, change)")
        .groupBy("supplier", "month")
        .agg(F.sum("change").alias("change"))
    )

    supplier_window = Window.partitionBy("supplier").orderBy("month")
    market_total = F.sum("holder_count").over(Window.partitionBy("month_start"))
    return (
        deltas.withColumn("holder_count", F.sum("change").over(supplier_window))
        .withColumn("until", lead("month").over(supplier_window))
        .filter("holder_count > 0")
        .withColumn("month", explode(sequence("month", col("until") - 1)))
        .select(
            first_day_of_month("month").alias("month_start"), "supplier", "holder_count"
        )
        .withColumn("share", col("holder_count") / market_total)
    )


def supplier_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count switches by year and supplier pair, with the median contract duration in days."""
    contract_columns = [
        *HOLDER_KEY,
        "supplier",
        "next_supplier",
        "startdate",
        "enddate",
    ]
    switches = (
        of_holders(load_staged(spark, folder, REPRESENTATIONS))
        .filter("supplier != next_supplier AND enddate >= startdate")
        .select(*contract_columns)
        .distinct()
    )
    total_outgoing = F.sum("switch_count").over(
        Window.partitionBy("switch_year", "supplier")
    )
    # The exact median keeps one counter per distinct duration, so the date range bounds its memory.
    median_days = median(datediff("enddate", "startdate"))
    return (
        switches.groupBy(
            calendar_year("enddate").alias("switch_year"), "supplier", "next_supplier"
        )
        .agg(count("*").alias("switch_count"), median_days.alias("median_days"))
        .withColumn("share", col("switch_count") / total_outgoing)
    )


def _ceil_month_index(day: str) -> Column:
    """Return the index of the first month that starts on or after ``day``."""
    return epoch_month(date_sub(day, 1)) + 1


JOBS = [supplier_energy, supplier_market_share, supplier_switches]
