"""Incrementally load a new delivery without rebuilding the stored tables.

Within the exports, the train files and the thefts are treated as the first delivery, and the test
files and the scoring list as the second.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from meterhouse.concurrency import run_concurrently
from meterhouse.operators.joins import null_safe_join
from meterhouse.operators.keys import encode_key, build_new_members
from meterhouse.operators.ordering import nulls_last, with_running_totals
from meterhouse.operators.unions import union_all
from meterhouse.plans import dimensions
from meterhouse.plans.selections import HOLDER_KEY, LINEAGE_COLUMNS, get_latest_versions
from meterhouse.plans.staging import load_staged
from meterhouse.plans.warehouse import Warehouse
from meterhouse.scratch import resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.exports import load_exports
from meterhouse.sources.layouts import (
    CONSUMPTIONS,
    RECORDS,
    REQUESTS,
    THEFTS,
    TRAIN,
    ACCOUNT_LAYOUTS,
    ExportLayout,
)
from meterhouse.sources.tables import StoredTable

HOLDER_METER_KEY = [*HOLDER_KEY, "ms_meter_nbr"]
READING_VALUE_COLUMNS = ["rate", "energy", *LINEAGE_COLUMNS]
HAS_READING_KEY = "(acct_nbr != '' AND successor IS NOT NULL AND ms_meter_nbr != '' AND date IS NOT NULL) IS TRUE"


def merge_accounts(accounts: StoredTable, delivery: Iterable[DataFrame]) -> DataFrame:
    """Append the delivery's new accounts with the next available ids and return the dimension.

    Existing ids never change, and the merge is idempotent. ``is_new`` flags the accounts added
    since the dimension was built.
    """
    existing = accounts.read()
    initial_id_count = accounts.current().notes.get("built_ids")
    initial_id_count = (
        existing.count() if initial_id_count is None else initial_id_count
    )
    account_refs = union_all(df.select("acct_nbr") for df in delivery)
    new_accounts = build_new_members(
        existing, account_refs, "acct_nbr", dimensions.accounts
    )
    merged = accounts.append(new_accounts, {"built_ids": initial_id_count})
    return merged.withColumn("is_new", col("account_id") >= initial_id_count)


def merge_readings(
    target: StoredTable, rejects: StoredTable, delivery: DataFrame
) -> DataFrame:
    """Upsert staged readings into ``target``, keeping each reading's latest version, and return it.

    Only the year partitions present in the delivery are rewritten. Rows with an incomplete key are
    appended to ``rejects``. Both writes are idempotent and independent of delivery order.
    """
    incoming = delivery.select(*HOLDER_METER_KEY, "date", *READING_VALUE_COLUMNS)

    def upsert_valid_rows() -> DataFrame:
        versions = incoming.filter(HAS_READING_KEY)
        if target.current():
            affected_years = [
                row[0] for row in versions.select(year("date")).distinct().collect()
            ]
            versions = versions.union(target.read_partitions(affected_years))
        merged = get_latest_versions(versions, HOLDER_METER_KEY, READING_VALUE_COLUMNS)
        renamed = merged.withColumnRenamed("date", "measurement_date")
        return target.replace_partitions(renamed, year("measurement_date"))

    def append_rejects() -> DataFrame:
        invalid_rows = incoming.filter(f"NOT ({HAS_READING_KEY})")
        if rejects.current():
            invalid_rows = null_safe_join(
                invalid_rows, rejects.read(), incoming.columns, "anti"
            )
        return rejects.append(invalid_rows)

    return run_concurrently(incoming.sparkSession, upsert_valid_rows, append_rejects)[0]


def upsert_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the train readings, then the rest, into a stored table of latest versions."""
    output = resolve_output_folder(spark, output)
    target = StoredTable(spark, files.join(output, "newest_readings"))
    rejects = StoredTable(spark, files.join(output, "rejected_readings"))
    readings = load_staged(spark, folder, CONSUMPTIONS)
    merge_readings(target, rejects, readings.filter(col("file_split") == TRAIN))
    return merge_readings(target, rejects, readings.filter(col("file_split") != TRAIN))


def extend_account_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the second delivery's accounts into the stored dimension, assigning new ids.

    If the dimension does not exist yet, it is initialized from the first delivery.
    """
    account_refs = _load_account_references(spark, folder)
    table = Warehouse(spark, output).table("accounts")
    if not table.current():
        table.replace(dimensions.accounts(account_refs.filter("came_first")))
    return merge_accounts(table, [account_refs.filter("NOT came_first")])


def audit_id_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare account ids built from the first delivery with those rebuilt from both deliveries."""
    by_account = _load_account_references(spark, folder).groupBy("acct_nbr")
    build_flags = by_account.agg(
        F.max("came_first").cast("int").alias("old"), lit(1).alias("new")
    )
    return (
        with_running_totals(build_flags, [], nulls_last("acct_nbr"), ["old", "new"])
        .select(
            "acct_nbr",
            when(col("old") == 1, col("old_so_far") - 1).alias("old_id"),
            (col("new_so_far") - 1).alias("new_id"),
        )
        .withColumn("shift", col("new_id") - col("old_id"))
    )


def encode_known_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each request's account id among accounts with a record, or null if unmatched."""
    requests, records = load_exports(spark, folder, [REQUESTS, RECORDS])
    known_accounts = dimensions.accounts(records).withColumnRenamed(
        "account_id", "known_account_id"
    )
    return encode_key(
        requests, known_accounts, "acct_nbr", "known_account_id", "left"
    ).select("file_split", "file_row", "known_account_id", "successor", "request_date")


def _load_account_references(spark: SparkSession, folder: str) -> DataFrame:
    """Load every exported row's account number, with ``came_first`` flagging the first delivery."""

    def select_account_refs(layout: ExportLayout, df: DataFrame) -> DataFrame:
        is_first_delivery = (
            col("file_split") == TRAIN if layout.has_splits else lit(layout is THEFTS)
        )
        return df.select("acct_nbr", is_first_delivery.alias("came_first"))

    return union_all(
        map(
            select_account_refs,
            ACCOUNT_LAYOUTS,
            load_exports(spark, folder, ACCOUNT_LAYOUTS),
        )
    )


JOBS = [
    upsert_readings,
    extend_account_ids,
    audit_id_drift,
    encode_known_accounts,
]
