"""Clean the raw exports, standardize their column names and parse their values.

Staging uses only row-level transformations: it never adds, drops or shuffles rows. All other jobs
build on it. Repairs to a train file are scoped by ``file_split``, so they never affect test rows.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

from meterhouse.concurrency import map_concurrently
from meterhouse.functions.dates import (
    mask_non_digits,
    read_day_first_date,
    read_iso_date,
    split_date_parts,
)
from meterhouse.functions.values import is_non_empty, replace_values, restrict_to_domain
from meterhouse.operators.columns import (
    conform_columns,
    drop_strict,
    patch_cells,
    rename_strict,
    require_columns,
    require_parseable,
)
from meterhouse.operators.ordering import (
    category_order,
    with_dense_ids,
    nulls_first,
    nulls_last,
)
from meterhouse.operators.unions import stack_columns, union_all
from meterhouse.sources import layouts
from meterhouse.sources.exports import load_export, load_exports
from meterhouse.sources.layouts import TEST, TRAIN, ExportLayout, read_status

# Known typos in the supplier contracts train file.
START_DATE_TYPOS = {"1199-11-22": "1999-11-22", "1199-12-08": "1999-12-08"}
SUPPLIER_TYPOS = {"Π": "π"}

# Voltage levels and the Greek labels for single-phase and three-phase, each in ascending order.
VOLTAGES = ("LOW", "MED")
PHASES = ("Μονοφασική", "Τριφασική")
PHASE_AND_POWER_PATTERN = f"({'|'.join(PHASES)}) ([0-9]*)"

UNKNOWN_REQUEST_TYPE = "unknown"
THEFT_DATE_COLUMNS = ("initial_detection_date", "detection_date")


@dataclass(frozen=True)
class CellRepair:
    """A correction to one cell of a raw export, identified by split, row position and column."""

    file_split: str
    file_row: int
    column: str
    value: object


@dataclass(frozen=True)
class Rules:
    """Configuration options for staging.

    ``strict`` raises an error on an unparseable date or status instead of returning null.

    ``theft_date_filler`` is the placeholder string for missing theft dates, or None to keep nulls.
    It is parsed day-first like any other theft date, so the default ``1985-1-1`` becomes
    2085-09-01. Pass ``1-1-1985`` for a date in the past.

    ``request_repairs`` are applied to the service requests. The default corrects the one train
    request whose end date is known to precede its start date.
    """

    strict: bool = False
    theft_date_filler: str | None = "1985-1-1"
    request_repairs: tuple[CellRepair, ...] = (
        CellRepair(TRAIN, 1806225, "completion_date", datetime.date(2014, 3, 4)),
    )


DEFAULT_RULES = Rules()
# For jobs that use theft dates in calculations, where a placeholder would be treated as real.
NO_FILLER_RULES = Rules(theft_date_filler=None)


def fill_theft_dates(raw: DataFrame, fill_value: str | None) -> DataFrame:
    """Replace null date strings in the raw thefts with ``fill_value``, unless it is None."""
    require_columns(raw, THEFT_DATE_COLUMNS)
    return raw if fill_value is None else raw.fillna(fill_value, THEFT_DATE_COLUMNS)


def mend_contract_typos(raw: DataFrame) -> DataFrame:
    """Correct known typos in the train rows of the raw contracts."""
    corrections = {
        "start_date": replace_values("start_date", START_DATE_TYPOS),
        "supplier": replace_values("supplier", SUPPLIER_TYPOS),
        "supplier_to": replace_values("supplier_to", SUPPLIER_TYPOS),
    }
    return patch_cells(raw, col("file_split") == TRAIN, corrections)


def apply_cell_repairs(raw: DataFrame, repairs: Sequence[CellRepair]) -> DataFrame:
    """Apply repairs by row position. A repair that matches no row is a no-op."""
    for repair in repairs:
        is_target = (col("file_split") == repair.file_split) & (
            col("file_row") == repair.file_row
        )
        raw = patch_cells(raw, is_target, {repair.column: lit(repair.value)})
    return raw


def parse_phase_and_power(description: Column | str) -> dict[str, Column]:
    """Extract the first phase label followed by a space, and the integer kVA right after it."""
    phase, digits = (
        regexp_extract(description, PHASE_AND_POWER_PATTERN, group) for group in (1, 2)
    )
    return {
        "phase": restrict_to_domain(phase, PHASES),
        "power": digits.try_cast("bigint"),
    }


def stage_readings(raw: DataFrame) -> DataFrame:
    """Rename the meter reading columns."""
    renames = {"bs_rate": "rate", "css_ms_hs_use": "energy", "measurement_date": "date"}
    return rename_strict(raw, renames)


def stage_records(raw: DataFrame) -> DataFrame:
    """Rename the account record columns, set invalid voltages to null and flag test rows."""
    renames = {
        "contract_capacity": "capacity",
        "parno": "power_name",
        "xrhsh": "use",
        "acct_control": "control",
        "acct_wgs84_x": "x",
        "acct_wgs84_y": "y",
    }
    return rename_strict(raw, renames).withColumns(
        {
            "voltage": restrict_to_domain("voltage", VOLTAGES),
            "test": col("file_split") == TEST,
        }
    )


def stage_contracts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Correct typos in the supplier contracts, then parse their start dates."""
    renames = {
        "supplier_to": "next_supplier",
        "start_date": "startdate",
        "end_date": "enddate",
    }
    renamed_df = rename_strict(mend_contract_typos(raw), renames)
    return _parse_columns(renamed_df, {"startdate": read_iso_date("startdate")}, rules)


def stage_requests(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Repair the service requests, fill blank types and parse the status if it is a string."""
    renames = {
        "request_type": "type",
        "compl_request_status": "status",
        "request_date": "startdate",
        "completion_date": "enddate",
    }
    request_type = when(is_non_empty("type"), col("type")).otherwise(
        UNKNOWN_REQUEST_TYPE
    )
    df = rename_strict(
        apply_cell_repairs(raw, rules.request_repairs), renames
    ).withColumn("type", request_type)
    if dict(df.dtypes)["status"] == "boolean":
        return df
    df = df.withColumn("status", nullif("status", lit("")))
    return _parse_columns(df, {"status": read_status("status")}, rules)


def stage_thefts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill and parse the manually entered theft dates, and drop the report date column."""
    renames = {
        "initial_detection_date": "date",
        "detection_date": "confirmdate",
        "non_registered_energy": "energy",
        "simeio_entopismou": "place",
        "tropos_entopismou": "method",
    }
    filled_df = fill_theft_dates(drop_strict(raw, "hmanaf"), rules.theft_date_filler)
    parse_exprs = {name: read_day_first_date(name) for name in THEFT_DATE_COLUMNS}
    return rename_strict(_parse_columns(filled_df, parse_exprs, rules), renames)


def stage_tests(raw: DataFrame) -> DataFrame:
    """Drop the empty prediction column from the list of account holders to be scored."""
    return drop_strict(raw, "prediction")


def stage_powers(raw: DataFrame) -> DataFrame:
    """Parse phase and power from the connection class descriptions."""
    renamed_df = rename_strict(
        require_columns(raw, ["description"]), {"parno": "power_name"}
    )
    return renamed_df.withColumns(parse_phase_and_power("description")).select(
        "phase", "power", "description", "power_name"
    )


def stage_rates(raw: DataFrame) -> DataFrame:
    """Rename the columns of the tariff lookup table."""
    return rename_strict(raw, {"bs_rate": "rate", "description": "rate_name"})


def stage_uses(raw: DataFrame) -> DataFrame:
    """Rename the columns of the usage class lookup table."""
    return rename_strict(raw, {"xrhsh": "use", "description": "use_name"})


def stage(
    raw: DataFrame, layout: ExportLayout, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the staging transformation for ``layout``, or return ``raw`` if there is none."""
    rule_based_transforms = {
        layouts.REPRESENTATIONS: stage_contracts,
        layouts.REQUESTS: stage_requests,
        layouts.THEFTS: stage_thefts,
    }
    simple_transforms = {
        layouts.CONSUMPTIONS: stage_readings,
        layouts.RECORDS: stage_records,
        layouts.TESTS: stage_tests,
        layouts.POWERS: stage_powers,
        layouts.RATES: stage_rates,
        layouts.USES: stage_uses,
    }
    if layout in rule_based_transforms:
        return rule_based_transforms[layout](raw, rules)
    return simple_transforms[layout](raw) if layout in simple_transforms else raw


def load_staged(
    spark: SparkSession, folder: str, layout: ExportLayout, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load one export and stage it."""
    return stage(load_export(spark, folder, layout, rules.strict), layout, rules)


def load_all_staged(
    spark: SparkSession,
    folder: str,
    *wanted: ExportLayout,
    rules: Rules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Load and stage several exports concurrently."""
    return map_concurrently(
        spark, lambda layout: load_staged(spark, folder, layout, rules), wanted
    )


def clean_consumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the meter readings of both splits as one table."""
    readings_df = load_staged(spark, folder, layouts.CONSUMPTIONS)
    return readings_df.select(
        "acct_nbr", "successor", "ms_meter_nbr", "rate", "energy", "date"
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the account records of both splits as one table, flagging rows from the test split."""
    columns = ["voltage", "capacity", "power_name", "use", "control", "x", "y", "test"]
    return load_staged(spark, folder, layouts.RECORDS).select(
        "acct_nbr", "successor", *columns
    )


def clean_representations(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stage the supplier contracts of both splits, correcting known typos in the train file."""
    return load_staged(spark, folder, layouts.REPRESENTATIONS, rules).select(
        "acct_nbr", "successor", "supplier", "next_supplier", "startdate", "enddate"
    )


def clean_requests(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stage the service requests of both splits, keeping the source split and row for lineage."""
    return load_staged(spark, folder, layouts.REQUESTS, rules).select(
        "file_split",
        "file_row",
        "acct_nbr",
        "successor",
        "type",
        "status",
        "startdate",
        "enddate",
    )


def clean_thefts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stage all theft cases. Unlike the fact table, this keeps those without a method or place."""
    return load_staged(spark, folder, layouts.THEFTS, rules).select(
        "acct_nbr", "successor", "date", "confirmdate", "energy", "place", "method"
    )


def clean_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the list of account holders to be scored."""
    return load_staged(spark, folder, layouts.TESTS).select("acct_nbr", "successor")


def clean_powers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the connection classes and rank them: single-phase first, then by power."""
    sort_keys = [
        *category_order("phase", PHASES),
        *nulls_last("power", "description", "power_name"),
    ]
    return with_dense_ids(
        load_staged(spark, folder, layouts.POWERS), sort_keys, "sort_position"
    )


def clean_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Union the tariff, supplier and usage lookups as code-label pairs, each ranked separately."""
    lookup_specs = {
        layouts.RATES: ("rate", "rate_name", nulls_last("code", "label")),
        layouts.SUPPLIERS: ("supplier", "supplier_name", nulls_first("label", "code")),
        layouts.USES: ("use", "use_name", nulls_last("code", "label")),
    }

    def load_ranked_lookup(layout: ExportLayout) -> DataFrame:
        code_col, label_col, sort_keys = lookup_specs[layout]
        df = (
            load_staged(spark, folder, layout)
            .select(code_col, label_col)
            .toDF("code", "label")
        )
        lookup_name = lit(layout.name).alias("lookup_name")
        return with_dense_ids(df, sort_keys, "sort_position").select(lookup_name, "*")

    return union_all(map_concurrently(spark, load_ranked_lookup, lookup_specs))


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each distinct theft date string is masked, split and parsed, for manual review."""
    dates_df = stack_columns(
        load_export(spark, folder, layouts.THEFTS), THEFT_DATE_COLUMNS, "text"
    )
    parts = split_date_parts("text")
    return (
        dates_df.dropna()
        .groupBy("text")
        .count()
        .select(
            col("text").alias("date_text"),
            col("count").alias("occurrences"),
            mask_non_digits("text").alias("masked"),
            parts.day.alias("day_part"),
            parts.month.alias("month_part"),
            parts.year.alias("year_part"),
            read_day_first_date("text").alias("parsed"),
        )
    )


def account_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Union readings, requests and thefts under a common event schema, without any repairs."""
    event_schema = {
        "acct_nbr": "string",
        "successor": "bigint",
        "kind": "string",
        "event_date": "date",
        "end_date": "date",
        "detail": "string",
        "meter": "string",
        "energy": "double",
    }
    readings_df, requests_df, thefts_df = load_exports(
        spark, folder, [layouts.CONSUMPTIONS, layouts.REQUESTS, layouts.THEFTS]
    )

    def to_events(event_type: str, df: DataFrame, **source_columns: str) -> DataFrame:
        renamed_df = rename_strict(
            df, {old: new for new, old in source_columns.items()}
        )
        return conform_columns(
            renamed_df.withColumn("kind", lit(event_type)), event_schema
        )

    readings_df = stage_readings(readings_df)
    thefts_df = stage_thefts(thefts_df, NO_FILLER_RULES)
    request_date_columns = {"event_date": "request_date", "end_date": "completion_date"}
    return union_all(
        [
            to_events(
                "reading",
                readings_df,
                event_date="date",
                detail="rate",
                meter="ms_meter_nbr",
            ),
            to_events(
                "request", requests_df, detail="request_type", **request_date_columns
            ),
            to_events(
                "theft",
                thefts_df,
                event_date="date",
                end_date="confirmdate",
                detail="method",
            ),
        ]
    )


def _parse_columns(
    df: DataFrame, parse_exprs: dict[str, Column], rules: Rules
) -> DataFrame:
    if rules.strict:
        require_parseable(df, parse_exprs)
    return df.withColumns(parse_exprs)


JOBS = [
    clean_consumptions,
    clean_records,
    clean_representations,
    clean_requests,
    clean_thefts,
    clean_tests,
    clean_powers,
    clean_lookups,
    parse_mixed_dates,
    account_timeline,
]
