"""Filtering and deduplication of staged rows, shared by all reports and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bitwise_not,
    col,
    datediff,
    desc,
    equal_null,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
)

from meterhouse.functions.values import is_non_empty, is_finite
from meterhouse.operators.skew import (
    HotKeys,
    estimate_scan_bytes,
    repartition_by_size,
    preaggregate_hot_keys,
)

# A holder is one customer of a supply point. A series is one meter's readings at one account.
HOLDER_KEY = ["acct_nbr", "successor"]
SERIES_KEY = ["acct_nbr", "ms_meter_nbr"]
LINEAGE_COLUMNS = ["file_split", "file_row"]


def of_holders(rows: DataFrame) -> DataFrame:
    """Keep the rows that have a non-empty account number and a non-null successor."""
    return rows.filter(is_non_empty("acct_nbr") & col("successor").isNotNull())


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a date and a finite, non-negative energy value."""
    return readings.filter(
        col("date").isNotNull() & (col("energy") >= 0) & is_finite("energy")
    )


def filter_signed_contracts(contracts: DataFrame) -> DataFrame:
    """Keep the contracts that have a start date and a supplier."""
    return contracts.dropna(subset=["startdate", "supplier"])


def get_latest_versions(
    rows: DataFrame,
    series_key: Sequence[str],
    value_columns: Sequence[str],
    hot: HotKeys | None = None,
    gather_by: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``series_key`` and ``date``, keeping the latest row's ``value_columns``.

    The test file was delivered after the train file, and later rows supersede earlier ones. The
    result has at most one row per series and date, so a window over a series is safe from skew
    however often it was redelivered, and reuses the shuffle done here. ``hot`` supplies the hot
    keys if they are already known. ``gather_by`` is a subset of ``series_key`` to repartition by,
    for a downstream step that groups by it.
    """
    key = [*series_key, "date"]
    payload_columns = list(dict.fromkeys([*value_columns, *LINEAGE_COLUMNS]))

    def deduplicate(versions: DataFrame) -> DataFrame:
        latest = min_by(
            struct(*payload_columns), struct("file_split", bitwise_not("file_row"))
        )
        return (
            versions.groupBy(*key).agg(latest.alias("winner")).select(*key, "winner.*")
        )

    hot = HotKeys.find(rows, series_key) if hot is None else hot
    version_window = Window.partitionBy(*series_key).orderBy(
        "date", "file_split", desc("file_row")
    )
    preaggregated = preaggregate_hot_keys(
        rows.select(*key, *payload_columns), hot, deduplicate
    )
    return (
        repartition_by_size(
            preaggregated, gather_by or series_key, estimate_scan_bytes(rows)
        )
        .withColumn("outdated", equal_null(lag("date").over(version_window), "date"))
        .filter("NOT outdated")
        .select(*key, *value_columns)
    )


def filter_keyed_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have an account number, a meter number and a date."""
    return readings.filter(
        is_non_empty("acct_nbr") & is_non_empty("ms_meter_nbr") & isnotnull("date")
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def compute_reading_periods(
    readings: DataFrame,
    *extra_columns: str,
    hot: HotKeys | None = None,
    gather_by: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate each series' valid readings and add ``previous_date`` and ``period_days``."""
    valid_readings = filter_keyed_readings(filter_valid_readings(readings))
    return (
        get_latest_versions(
            valid_readings, SERIES_KEY, ["energy", *extra_columns], hot, gather_by
        )
        .withColumn("previous_date", lag("date").over(series_window()))
        .withColumn("period_days", datediff("date", "previous_date").cast("bigint"))
    )


def with_theft_flag(
    rows: DataFrame, thefts: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Add a ``theft`` column that is true if any theft case matches the row on ``join_key``.

    Intended for tables with few rows per key.
    """
    theft_keys = thefts.select(*join_key).distinct().withColumn("theft", lit(True))
    return rows.join(theft_keys, list(join_key), "left").fillna({"theft": False})
