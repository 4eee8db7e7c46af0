"""Audits of data entry errors: those that staging corrects and likely ones for manual review."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    lpad,
    regexp_extract,
    struct,
    when,
)

from meterhouse.functions.dates import (
    mask_non_digits,
    read_day_first_date,
    read_iso_date,
)
from meterhouse.operators.columns import evaluate_once
from meterhouse.operators.joins import lookup_join, materialize_with_stats
from meterhouse.operators.unions import union_all
from meterhouse.plans.selections import HOLDER_KEY
from meterhouse.plans.staging import (
    DEFAULT_RULES,
    THEFT_DATE_COLUMNS,
    Rules,
    fill_theft_dates,
    apply_cell_repairs,
    mend_contract_typos,
)
from meterhouse.sources.exports import load_export, load_exports
from meterhouse.sources.layouts import (
    RECORDS,
    REPRESENTATIONS,
    REQUESTS,
    THEFTS,
    ACCOUNT_LAYOUTS,
    ExportLayout,
)

ACCOUNT_DIGITS = 11


def audit_repairs(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every cell that staging fills or corrects, with its old and new values."""
    repair_fns = {
        THEFTS: lambda raw: fill_theft_dates(raw, rules.theft_date_filler),
        REPRESENTATIONS: mend_contract_typos,
        REQUESTS: lambda raw: apply_cell_repairs(raw, rules.request_repairs),
    }
    raw_dfs = load_exports(spark, folder, list(repair_fns))
    return union_all(map(_find_changed_cells, repair_fns, raw_dfs, repair_fns.values()))


def audit_account_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return account numbers that are not 11 digits, each of which gets its own surrogate key.

    If a value was only padded with spaces or cast to a number, ``meant`` is the normalized account
    number, and ``has_record`` indicates whether that account exists in the account records.
    """
    raw_dfs = dict(zip(ACCOUNT_LAYOUTS, load_exports(spark, folder, ACCOUNT_LAYOUTS)))
    digits = regexp_extract(
        "acct_nbr", rf"\A *+([0-9]{{1,{ACCOUNT_DIGITS}}})(?:\.0)? *+\z", 1
    )
    malformed_df = (
        union_all(df.select("acct_nbr") for df in raw_dfs.values())
        .filter(~col("acct_nbr").rlike(rf"\A[0-9]{{{ACCOUNT_DIGITS}}}\z"))
        .groupBy("acct_nbr")
        .agg(count("*").alias("row_count"))
        .withColumn("meant", when(digits != "", lpad(digits, ACCOUNT_DIGITS, "0")))
    )
    accounts_df = (
        raw_dfs[RECORDS].selectExpr("acct_nbr AS meant", "true AS has_record").dropna()
    )
    joined_df = lookup_join(
        materialize_with_stats(malformed_df), accounts_df.distinct(), ["meant"], "left"
    )
    return joined_df.fillna({"has_record": False})


def audit_year_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return theft dates entered year-first, which the day-first parser misparses or rejects."""
    dates_df = load_export(spark, folder, THEFTS).unpivot(
        HOLDER_KEY, list(THEFT_DATE_COLUMNS), "column_name", "date_text"
    )
    year_first_text = regexp_extract(
        mask_non_digits("date_text"),
        r"\A-*+([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:-|\z)",
        1,
    )
    return (
        evaluate_once(dates_df, "meant", read_iso_date(year_first_text))
        .dropna(subset="meant")
        .withColumn("read_as", read_day_first_date("date_text"))
    )


def _find_changed_cells(
    layout: ExportLayout, raw: DataFrame, repair: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def diff_column(name: str) -> Column:
        before = col("original")[name]
        after = col(name)
        values = before.cast("string").alias("old_value"), after.cast("string").alias(
            "new_value"
        )
        change_struct = struct(lit(name).alias("column_name"), *values)
        return when(~before.eqNullSafe(after), change_struct)

    changes = array_compact(array(*map(diff_column, layout.types)))
    return repair(raw.withColumn("original", struct(*layout.types))).select(
        lit(layout.table).alias("source_table"), *HOLDER_KEY, inline(changes)
    )


JOBS = [audit_repairs, audit_account_spellings, audit_year_first_dates]
