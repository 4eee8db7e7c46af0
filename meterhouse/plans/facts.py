"""Build the seven fact tables by joining staged tables to the stored dimensions.

A code that maps to two surrogate ids duplicates its rows; ``audit_row_balance`` counts the rows
added and dropped. A key missing from its dimension fails the job, so a failed lookup never drops a
row or stores it with a null id.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull

from meterhouse.operators.joins import fits_broadcast, lookup_join
from meterhouse.operators.keys import encode_key, require_ids
from meterhouse.operators.ordering import nulls_last, sort_rows
from meterhouse.operators.placement import Placement
from meterhouse.operators.skew import ROWS
from meterhouse.scratch import discard, materialize

READING_COLUMNS = ("account_id", "successor", "rate_id", "meter_id", "energy", "date")
INSTALLATION_KEY = ("acct_nbr", "ms_meter_nbr")
READING_KEY = (*INSTALLATION_KEY, "rate")


@dataclass(frozen=True)
class PartitionedReadings:
    """Readings partitioned by account, meter and tariff, along with their distinct ``keys``.

    The dimensions are built from the keys, and their ids are joined back without reshuffling the
    readings. ``account_keys`` holds the same keys, co-partitioned with the accounts if those are
    partitioned.
    """

    rows: DataFrame
    keys: DataFrame
    account_keys: DataFrame
    placement: Placement

    def encode(
        self, accounts: DataFrame, meters: DataFrame, rates: DataFrame
    ) -> DataFrame:
        """Add the account, meter and tariff surrogate ids to each reading.

        The string key columns are re-derived after each shuffle to keep them out of the shuffle.
        """
        by_key = self.placement
        by_meter = Placement.of([self.keys], ["ms_meter_nbr"])
        ids = encode_key(self.account_keys, accounts, "acct_nbr", "account_id", "left")
        ids = by_meter.place(by_key.with_key(ids))
        ids = lookup_join(ids, by_meter.place_lookup(meters), ["ms_meter_nbr"], "left")
        ids = ids.select(by_key.column, "account_id", "meter_id")
        ids = by_key.with_key(ids.repartition(by_key.tasks, by_key.column))
        ids = encode_key(ids, rates, "rate", "rate_id", "left", keys_like=self.keys)
        encoded = lookup_join(self.rows, ids, READING_KEY, "left")
        return require_ids(encoded, "account_id", "meter_id", "rate_id")


@contextmanager
def gather_readings(readings: DataFrame | None) -> Iterator[PartitionedReadings | None]:
    """Repartition a large readings table once, for reuse by three dimensions and the reading fact.

    Yields None if there is no table or it is small enough that rescanning is cheaper.
    """
    if readings is None or fits_broadcast(readings.select(*READING_KEY)):
        yield None
        return
    by_key = Placement.of([readings], READING_KEY)
    projected = readings.select(*READING_KEY, "successor", "energy", "date")
    with by_key.kept(by_key.place(projected), eager=False) as partitioned:
        partition_keys = materialize(partitioned.select(by_key.column).distinct())
        keys = by_key.with_key(partition_keys)
        yield PartitionedReadings(partitioned, keys, keys, by_key)
        discard(partition_keys)


def extract_reading_keys(readings: DataFrame) -> DataFrame:
    """Extract the keys from a batch of readings, for reuse by three dimensions.

    Each meter has dozens of readings, so deduplicating a large table here costs one shuffle and
    saves two later. Rows are also counted per key, so joins can detect skew without another scan.
    """
    keys = readings.select(*READING_KEY)
    if fits_broadcast(keys):
        return keys
    return materialize(keys.groupBy(*keys.columns).agg(count("*").alias(ROWS)))


def encode_readings(
    readings: DataFrame,
    accounts: DataFrame,
    meters: DataFrame,
    rates: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Replace each reading's account, meter and tariff with surrogate ids.

    If neither accounts nor meters can be broadcast, their ids are looked up once per distinct
    (account, meter) pair in ``keys``. The readings are then shuffled once instead of twice, and the
    composite join key reduces skew from accounts with many meters.
    """
    keys = readings if keys is None else keys
    with_rate_id = encode_key(
        readings, rates, "rate", "rate_id", "left", keys_like=keys
    )

    def with_ids(df: DataFrame, keys_like: DataFrame) -> DataFrame:
        df = lookup_join(df, accounts, ["acct_nbr"], "left", keys_like=keys_like)
        return lookup_join(df, meters, ["ms_meter_nbr"], "left", keys_like=keys_like)

    if fits_broadcast(accounts) or fits_broadcast(meters):
        encoded = with_ids(with_rate_id, keys)
    else:
        installations = with_ids(
            keys.select(*INSTALLATION_KEY).distinct(), keys.drop(ROWS)
        )
        encoded = lookup_join(
            with_rate_id, installations, INSTALLATION_KEY, "left", keys_like=keys
        )
    return require_ids(
        encoded.drop(*INSTALLATION_KEY), "account_id", "meter_id", "rate_id"
    )


def consumptions(
    readings: DataFrame,
    accounts: DataFrame,
    meters: DataFrame,
    rates: DataFrame,
    keys: PartitionedReadings | None = None,
) -> DataFrame:
    """Return one row per meter reading. ``keys`` is the value yielded by ``gather_readings``."""
    dimensions = accounts, meters, rates
    encoded = (
        keys.encode(*dimensions) if keys else encode_readings(readings, *dimensions)
    )
    return encoded.select(*READING_COLUMNS)


def thefts(
    cases: DataFrame, accounts: DataFrame, methods: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per theft case, dropping cases with a null method or place."""
    df = _with_dimension_id(
        cases.dropna(subset=["method", "place"]), methods, "method", cases
    )
    df = _with_dimension_id(df, places, "place", cases)
    return _with_account_id(df, accounts, cases).select(
        "account_id",
        "successor",
        "method_id",
        "place_id",
        "energy",
        "date",
        "confirmdate",
    )


def build_located_records(
    holders: DataFrame, accounts: DataFrame, powers: DataFrame, uses: DataFrame
) -> DataFrame:
    """Return one row per account record, including the account's coordinates."""
    df = _with_dimension_id(
        _with_dimension_id(holders, powers, "power_name", holders), uses, "use", holders
    )
    columns = ["voltage", "capacity", "power_id", "use_id", "control", "x", "y", "test"]
    return _with_account_id(df, accounts, holders).select(
        "account_id", "successor", *columns
    )


def records(
    holders: DataFrame, accounts: DataFrame, powers: DataFrame, uses: DataFrame
) -> DataFrame:
    """Return one row per account record. Coordinates are stored separately, per account."""
    return build_located_records(holders, accounts, powers, uses).drop("x", "y")


def locations(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per distinct account position, ordered by account."""
    positions = _with_account_id(holders, accounts, holders)
    return (
        positions.select("account_id", "x", "y")
        .distinct()
        .orderBy("account_id", "x", "y")
    )


def representations(
    contracts: DataFrame, accounts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return one row per supplier contract, dropping contracts with no current supplier."""
    df = _with_dimension_id(
        contracts.dropna(subset="supplier"), suppliers, "supplier", contracts
    )
    df = df.withColumn("is_last", isnull("next_supplier"))
    df = encode_key(
        df,
        suppliers,
        "supplier",
        "supplier_id",
        "left",
        role="next_",
        keys_like=contracts,
    )
    df = require_ids(df, "next_supplier_id", unless=col("is_last"))
    return _with_account_id(df, accounts, contracts).select(
        "account_id",
        "successor",
        "supplier_id",
        "next_supplier_id",
        "startdate",
        "enddate",
    )


def requests(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per service request."""
    return _with_account_id(tickets, accounts, tickets).select(
        "account_id", "successor", "type", "status", "startdate", "enddate"
    )


def tests(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per entry in the list of holders to score, ordered by account."""
    df = _with_account_id(holders, accounts, holders).select("account_id", "successor")
    return sort_rows(df, nulls_last("account_id", "successor"))


def _with_account_id(
    df: DataFrame, accounts: DataFrame, staged: DataFrame
) -> DataFrame:
    return _with_dimension_id(df, accounts, "acct_nbr", staged)


def _with_dimension_id(
    df: DataFrame, dimension: DataFrame, key: str, staged: DataFrame
) -> DataFrame:
    id_column = dimension.columns[0]
    encoded = encode_key(df, dimension, key, id_column, "left", keys_like=staged)
    return require_ids(encoded, id_column)
