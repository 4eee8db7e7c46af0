"""Data quality checks. They only report findings and never fail a job or modify a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from meterhouse.concurrency import map_concurrently, run_concurrently
from meterhouse.operators.columns import evaluate_once
from meterhouse.operators.joins import lookup_join, null_safe_join
from meterhouse.operators.keys import encode_key, find_duplicate_key_rows
from meterhouse.operators.ordering import nulls_last, with_lead_values
from meterhouse.operators.profiling import profile_tables
from meterhouse.operators.skew import HotKeys, apply_by_key_skew
from meterhouse.operators.unions import stack_columns, union_all
from meterhouse.plans import dimensions
from meterhouse.plans.selections import HOLDER_KEY, of_holders, filter_signed_contracts
from meterhouse.plans.staging import (
    DEFAULT_RULES,
    NO_FILLER_RULES,
    Rules,
    clean_records,
    load_all_staged,
    load_staged,
)
from meterhouse.plans.warehouse import DIMENSIONS, FACTS, BuildResult, Warehouse
from meterhouse.scratch import materialize
from meterhouse.sources import files, layouts
from meterhouse.sources.exports import load_export, load_exports
from meterhouse.sources.layouts import (
    CONSUMPTIONS,
    POWERS,
    RATES,
    RECORDS,
    REPRESENTATIONS,
    REQUESTS,
    SUPPLIERS,
    TEST,
    TESTS,
    THEFTS,
    TRAIN,
    USES,
    ACCOUNT_LAYOUTS,
    ExportLayout,
)
from meterhouse.sources.tables import StoredTable

READING_KEY = [*HOLDER_KEY, "ms_meter_nbr", "measurement_date"]


def audit_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return all account records with a duplicate holder key."""
    return find_duplicate_key_rows(clean_records(spark, folder), HOLDER_KEY)


def audit_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coordinates of accounts with more than one distinct location."""
    staged = dict(
        zip(ACCOUNT_LAYOUTS, load_all_staged(spark, folder, *ACCOUNT_LAYOUTS))
    )
    locations_df = staged[RECORDS].select("acct_nbr", "x", "y").distinct()
    duplicates_df, accounts_df = run_concurrently(
        spark,
        lambda: materialize(find_duplicate_key_rows(locations_df, ["acct_nbr"])),
        lambda: dimensions.accounts(*staged.values()),
    )
    return encode_key(duplicates_df, accounts_df, "acct_nbr", "account_id").select(
        "account_id", "x", "y"
    )


def audit_unnamed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return tariffs in use that are missing from the lookup table or have a null name."""
    rates_df = dimensions.rates(*load_all_staged(spark, folder, CONSUMPTIONS, RATES))
    return _filter_unnamed(rates_df, "rate_name")


def audit_unnamed_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return suppliers in use that are missing from the lookup table or have a null name."""
    suppliers_df = dimensions.suppliers(
        *load_all_staged(spark, folder, REPRESENTATIONS, SUPPLIERS)
    )
    return _filter_unnamed(suppliers_df, "supplier_name")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and the row, non-null and empty-string counts of each export column."""
    export_dfs = load_exports(spark, folder, layouts.ALL_LAYOUTS)
    return profile_tables(
        {layout.table: df for layout, df in zip(layouts.ALL_LAYOUTS, export_dfs)}
    )


def build_findings(build: BuildResult) -> dict[str, DataFrame]:
    """Return the rows that fail each of the four standard checks on a full build."""
    return {
        "record_keys": find_duplicate_key_rows(build.staged[RECORDS], HOLDER_KEY),
        "location_keys": find_duplicate_key_rows(
            build.stored["factored_locations"], ["account_id"]
        ),
        "unnamed_rates": _filter_unnamed(build.stored["rates"], "rate_name"),
        "unnamed_suppliers": _filter_unnamed(
            build.stored["suppliers"], "supplier_name"
        ),
    }


def build_profile(build: BuildResult) -> DataFrame:
    """Profile every table of a full build, at each ``stage`` from loaded to stored."""
    tables_by_stage = {
        "loaded": {layout.table: df for layout, df in build.loaded.items()},
        "cleaned": {layout.name: df for layout, df in build.staged.items()},
        "dimension": {name: build.stored[name] for name in DIMENSIONS},
        "fact": {name: build.stored[name] for name in FACTS},
    }
    return union_all(
        profile_tables(tables).select(lit(stage).alias("stage"), "*")
        for stage, tables in tables_by_stage.items()
    )


def build_warehouse_audited(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the warehouse, write its profile and findings under ``audit``, and return finding counts."""
    warehouse = Warehouse(spark, output, file_format)
    build = warehouse.build(folder, rules=rules, all_positions=True)
    findings = build_findings(build)

    def write_report(name: str) -> DataFrame:
        report_df = findings[name] if name in findings else build_profile(build)
        return StoredTable(spark, files.join(warehouse.folder, "audit", name)).replace(
            report_df
        )

    reports = map_concurrently(spark, write_report, [*findings, "profile"])
    counts_df = union_all(
        df.agg(lit(name).alias("check_name"), count("*").alias("findings"))
        for name, df in zip(findings, reports)
    )
    return counts_df.withColumn("passed", col("findings") == 0)


def audit_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the four lookup tables with the codes in use, flagging unknown, unused and duplicate codes."""
    required_layouts = [CONSUMPTIONS, RECORDS, REPRESENTATIONS, *layouts.LOOKUP_LAYOUTS]
    raw = dict(zip(required_layouts, load_exports(spark, folder, required_layouts)))
    supplier_codes_df = stack_columns(
        raw[REPRESENTATIONS], ["supplier", "supplier_to"], "supplier"
    ).dropna()
    references = {
        POWERS: (raw[RECORDS], "parno"),
        RATES: (raw[CONSUMPTIONS], "bs_rate"),
        SUPPLIERS: (supplier_codes_df, "supplier"),
        USES: (raw[RECORDS], "xrhsh"),
    }
    codes_df = union_all(
        df.selectExpr(
            f"'{lookup.name}' AS lookup_name",
            f"{code_column} AS code",
            f"{is_used} AS used",
        )
        for lookup, (source_df, code_column) in references.items()
        for df, is_used in [(source_df, True), (raw[lookup], False)]
    )
    verdict = (
        when(col("listed_count") == 0, "unknown")
        .when(col("used_count") == 0, "unused")
        .when(col("listed_count") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        codes_df.groupBy("lookup_name", "code")
        .agg(
            count_if("used").alias("used_count"),
            count_if(~codes_df.used).alias("listed_count"),
        )
        .withColumn("verdict", verdict)
    )


def audit_row_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each fact's row count: rows dropped for null keys and added by duplicate lookup codes."""
    staged = dict(
        zip(layouts.ALL_LAYOUTS, load_all_staged(spark, folder, *layouts.ALL_LAYOUTS))
    )
    suppliers_df = staged[SUPPLIERS].select("supplier")
    required = {REPRESENTATIONS: ["supplier"], THEFTS: ["method", "place"]}
    lookups = {
        CONSUMPTIONS: {"rate": staged[RATES]},
        RECORDS: {"power_name": staged[POWERS], "use": staged[USES]},
        REPRESENTATIONS: {
            "supplier": suppliers_df,
            "next_supplier": suppliers_df.dropna().toDF("next_supplier"),
        },
    }
    return union_all(
        _reconcile_row_counts(
            layout, staged[layout], required.get(layout, []), lookups.get(layout, {})
        )
        for layout in ACCOUNT_LAYOUTS
    )


def audit_holder_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose holder has no account record, or has one only in the other split."""
    raw = dict(zip(ACCOUNT_LAYOUTS, load_exports(spark, folder, ACCOUNT_LAYOUTS)))
    record_splits_df = (
        raw.pop(RECORDS)
        .groupBy(*HOLDER_KEY)
        .agg(collect_set("file_split").alias("filed_under"))
    )
    implied_splits = {THEFTS: lit(TRAIN), TESTS: lit(TEST)}
    references_df = union_all(
        df.select(
            lit(layout.table).alias("source_table"),
            *HOLDER_KEY,
            implied_splits.get(layout, col("file_split")).alias("split"),
        )
        for layout, df in raw.items()
    )
    problem = when(col("filed_under").isNull(), "no_record").when(
        ~array_contains("filed_under", col("split")), "split_differs"
    )
    return (
        null_safe_join(
            references_df.groupBy(*references_df.columns).count(),
            record_splits_df,
            HOLDER_KEY,
            "left",
        )
        .filter(problem.isNotNull())
        .groupBy("source_table", *HOLDER_KEY, problem.alias("problem"))
        .agg(F.sum("count").alias("row_count"))
    )


def audit_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests, contracts and thefts that still end before they start after staging repairs."""
    date_columns = {
        REQUESTS: ("startdate", "enddate"),
        REPRESENTATIONS: ("startdate", "enddate"),
        THEFTS: ("date", "confirmdate"),
    }
    staged = load_all_staged(spark, folder, *date_columns, rules=NO_FILLER_RULES)

    def select_date_ranges(layout: ExportLayout, df: DataFrame) -> DataFrame:
        start, end = map(col, date_columns[layout])
        date_range = struct(start.alias("startdate"), end.alias("enddate"))
        source_table = lit(layout.table).alias("source_table")
        return evaluate_once(df, "span", date_range).select(
            source_table, *HOLDER_KEY, "span.*"
        )

    return union_all(map(select_date_ranges, date_columns, staged)).filter(
        "enddate < startdate"
    )


def audit_contract_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps, gaps and next-supplier mismatches between a holder's consecutive contracts."""
    contract_columns = ["startdate", "enddate", "supplier", "supplier_to"]
    staged_df = filter_signed_contracts(
        of_holders(load_staged(spark, folder, REPRESENTATIONS))
    )
    contracts_df = staged_df.withColumnRenamed("next_supplier", "supplier_to").select(
        *HOLDER_KEY, *contract_columns
    )
    lead_columns = {"following_start": "startdate", "following_supplier": "supplier"}
    order_by = nulls_last(*contract_columns)
    with_next_df = with_lead_values(
        contracts_df.distinct(),
        HOLDER_KEY,
        order_by,
        lead_columns,
        keys_like=contracts_df,
    )

    end = col("enddate")
    next_start = col("following_start")
    problem = (
        when(end.isNull() | (end > next_start), "overlap")
        .when(end < next_start, "gap")
        .when(~equal_null("supplier_to", "following_supplier"), "wrong_next")
    )
    return with_next_df.withColumn("problem", problem).dropna(
        subset=["following_start", "problem"]
    )


def audit_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate reading keys. ``versions`` above 1 means the duplicates have conflicting values."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*READING_KEY).agg(
            count("*").alias("copies"),
            count_distinct(struct("bs_rate", "css_ms_hs_use")).alias("versions"),
            (F.min("file_split") != F.max("file_split")).alias("across_splits"),
        )
        return counts_df.filter("copies > 1")

    def count_duplicates_prefiltered(df: DataFrame) -> DataFrame:
        # A hash sorts faster than the full key, and count_duplicates drops any hash collisions.
        has_duplicate_hash = (
            count("*").over(Window.partitionBy(xxhash64(*READING_KEY))) > 1
        )
        return count_duplicates(
            df.withColumn("repeated", has_duplicate_hash).filter("repeated")
        )

    readings_df = load_export(spark, folder, CONSUMPTIONS)
    return apply_by_key_skew(
        readings_df,
        HotKeys.find(readings_df, READING_KEY),
        count_duplicates_prefiltered,
        count_duplicates,
    )


def _filter_unnamed(dimension: DataFrame, name_column: str) -> DataFrame:
    return dimension.filter(col(name_column).isNull())


def _reconcile_row_counts(
    layout: ExportLayout,
    df: DataFrame,
    required: Sequence[str],
    lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Reconcile an export's row count, given nulls in ``required`` columns and fan-out from ``lookups``."""
    is_complete = expr(
        " AND ".join(["true", *(f"{name} IS NOT NULL" for name in required)])
    )
    fanout_df = counts_df = df.groupBy(
        *lookups, is_complete.cast("bigint").alias("copies")
    ).count()
    for join_key, lookup_df in lookups.items():
        lookup_counts_df = lookup_df.groupBy(join_key).agg(count("*").alias("listings"))
        fanout_df = lookup_join(
            fanout_df, lookup_counts_df, [join_key], "left", keys_like=counts_df
        )
        fanout_df = fanout_df.withColumn(
            "copies", expr("copies * ifnull(listings, 1)")
        ).drop("listings")
    return fanout_df.selectExpr(
        f"'{layout.table}' AS source_table",
        "zeroifnull(sum(count)) AS input_rows",
        "zeroifnull(sum(count) FILTER (WHERE copies = 0)) AS dropped_rows",
        "zeroifnull(sum(count * (copies - 1)) FILTER (WHERE copies > 1)) AS added_rows",
        "zeroifnull(sum(count * copies)) AS output_rows",
    )


JOBS = [
    audit_record_keys,
    audit_location_keys,
    audit_unnamed_rates,
    audit_unnamed_suppliers,
    profile_columns,
    build_warehouse_audited,
    audit_lookup_coverage,
    audit_row_balance,
    audit_holder_links,
    audit_date_order,
    audit_contract_chains,
    audit_reading_keys,
]
