"""Build and write the warehouse: eight dimension tables, then seven fact tables that use them."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when, xxhash64

from meterhouse.concurrency import map_concurrently
from meterhouse.errors import StaleTableError
from meterhouse.operators.columns import quoted
from meterhouse.operators.placement import Placement
from meterhouse.operators.unions import union_all
from meterhouse.plans import dimensions, facts
from meterhouse.plans.staging import DEFAULT_RULES, Rules, load_staged, stage
from meterhouse.scratch import resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.exports import fingerprint_export, load_export
from meterhouse.sources.layouts import (
    CONSUMPTIONS,
    POWERS,
    RATES,
    RECORDS,
    REPRESENTATIONS,
    REQUESTS,
    SUPPLIERS,
    TESTS,
    THEFTS,
    USES,
    ACCOUNT_LAYOUTS,
    ExportLayout,
)
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import Commit, StoredTable

PRIMARY_LAYER = "primary"
INTERMEDIATE_LAYER = "intermediate"
READING_FACT = "factored_consumptions"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``build`` takes the staged exports, then the stored dimensions."""

    layer: str
    build: Callable[..., DataFrame]
    exports: Sequence[ExportLayout]
    dimensions: Sequence[str] = ()


DIMENSIONS = {
    "accounts": TableSpec(PRIMARY_LAYER, dimensions.accounts, ACCOUNT_LAYOUTS),
    "meters": TableSpec(PRIMARY_LAYER, dimensions.meters, [CONSUMPTIONS]),
    "methods": TableSpec(PRIMARY_LAYER, dimensions.methods, [THEFTS]),
    "places": TableSpec(PRIMARY_LAYER, dimensions.places, [THEFTS]),
    "powers": TableSpec(PRIMARY_LAYER, dimensions.powers, [RECORDS, POWERS]),
    "rates": TableSpec(PRIMARY_LAYER, dimensions.rates, [CONSUMPTIONS, RATES]),
    "suppliers": TableSpec(
        PRIMARY_LAYER, dimensions.suppliers, [REPRESENTATIONS, SUPPLIERS]
    ),
    "uses": TableSpec(PRIMARY_LAYER, dimensions.uses, [RECORDS, USES]),
}
FACTS = {
    READING_FACT: TableSpec(
        INTERMEDIATE_LAYER,
        facts.consumptions,
        [CONSUMPTIONS],
        ["accounts", "meters", "rates"],
    ),
    "factored_powerthefts": TableSpec(
        INTERMEDIATE_LAYER, facts.thefts, [THEFTS], ["accounts", "methods", "places"]
    ),
    "factored_records": TableSpec(
        INTERMEDIATE_LAYER, facts.records, [RECORDS], ["accounts", "powers", "uses"]
    ),
    "factored_locations": TableSpec(
        INTERMEDIATE_LAYER, facts.locations, [RECORDS], ["accounts"]
    ),
    "factored_representations": TableSpec(
        INTERMEDIATE_LAYER,
        facts.representations,
        [REPRESENTATIONS],
        ["accounts", "suppliers"],
    ),
    "factored_requests": TableSpec(
        INTERMEDIATE_LAYER, facts.requests, [REQUESTS], ["accounts"]
    ),
    "tests": TableSpec(PRIMARY_LAYER, facts.tests, [TESTS], ["accounts"]),
}
TABLES = DIMENSIONS | FACTS


def get_required_exports(names: Iterable[str]) -> list[ExportLayout]:
    """Return the exports that the named tables depend on, directly or through a dimension."""
    layouts = (
        layout
        for name in _resolve_build_order(names)
        for layout in TABLES[name].exports
    )
    return list(dict.fromkeys(layouts))


@dataclass(frozen=True)
class BuildResult:
    """A build's raw and staged inputs, its output tables, and the names of the tables it reused."""

    loaded: Mapping[ExportLayout, DataFrame]
    staged: Mapping[ExportLayout, DataFrame]
    stored: Mapping[str, DataFrame]
    kept: Sequence[str]


class Warehouse:
    """The tables stored under ``folder``, with one subfolder per layer.

    ``file_format`` defaults to the format of the existing tables, or Parquet for a new warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.file_format = file_format or "parquet"
        if folder and not file_format and (commits := self.commits()):
            self.file_format = next(iter(commits.values())).file_format

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table."""
        path = files.join(self.folder, TABLES[name].layer, name)
        return StoredTable(self.spark, path, self.file_format)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``StaleTableError`` if its dimensions were rebuilt without it."""
        df = self.table(name).read()
        if not self._has_current_ids(name):
            raise StaleTableError(
                f"{name} is older than its dimensions; resume the build"
            )
        return df

    def commits(self) -> dict[str, Commit]:
        """Return the current commit of each existing table."""
        return {
            name: commit for name in TABLES if (commit := self.table(name).current())
        }

    def stored(self) -> dict[str, DataFrame]:
        """Read all existing tables, including stale fact tables."""
        return {name: self.table(name).read() for name in self.commits()}

    def numberings(self, name: str) -> dict[str, str]:
        """Return the base version of each of a table's dimensions; appends preserve their ids."""
        commits = {dim: self.table(dim).current() for dim in TABLES[name].dimensions}
        return {dim: commit.base for dim, commit in commits.items() if commit}

    def read_or_build(self, exports_dir: str, names: Sequence[str]) -> list[DataFrame]:
        """Read the named tables, first building any that do not exist yet."""
        self.build(
            exports_dir, [name for name in names if not self.table(name).current()]
        )
        return [self.read(name) for name in names]

    def build(
        self,
        exports_dir: str,
        names: Collection[str] = TABLES,
        rules: Rules = DEFAULT_RULES,
        resume: bool = False,
        corrected: Mapping[ExportLayout, DataFrame] | None = None,
        all_positions: bool = False,
    ) -> BuildResult:
        """Build the named tables and their required dimensions from ``exports_dir``.

        All input is validated before any write. A required dimension is reused if it was fully
        written from the same files and rules. With ``resume``, the named tables are reused too.
        Strict rules apply to the exports of the named tables, not to those read only for keys.
        ``corrected`` supplies raw DataFrames that override exports in the folder. Unless
        ``all_positions`` is set, ``file_row`` is loaded only for requests, whose repairs need it.
        """
        corrected = corrected or {}
        lineage = self._origins(
            exports_dir, _resolve_build_order(names), rules, corrected
        )
        reuse_candidates = {
            name: lineage[name] for name in lineage if resume or name not in names
        }
        reused = self._reusable(reuse_candidates)
        pending = {
            name: origin for name, origin in lineage.items() if name not in reused
        }

        direct_exports = {layout for name in names for layout in TABLES[name].exports}
        lenient = replace(rules, strict=False)
        layouts = (layout for name in pending for layout in TABLES[name].exports)
        rules_by_export = {
            layout: rules if layout in direct_exports else lenient for layout in layouts
        }
        loaded, staged = self._load(
            exports_dir, rules_by_export, corrected, all_positions
        )
        readings_df = staged[CONSUMPTIONS] if READING_FACT in pending else None
        with facts.gather_readings(readings_df) as readings:
            return BuildResult(
                loaded,
                staged,
                self._store(pending, staged, reused, readings),
                list(reused),
            )

    def _reusable(self, lineage: Mapping[str, dict]) -> dict[str, DataFrame]:
        """Read the tables that were fully written with this lineage and whose ids remain valid."""
        reused = {}
        for name, origin in lineage.items():
            commit = self.table(name).current()
            inputs_unchanged = commit and commit.notes.get("origin") == origin
            dimensions_reused = set(TABLES[name].dimensions) <= set(reused)
            if inputs_unchanged and dimensions_reused and self._has_current_ids(name):
                reused[name] = self.table(name).read()
        return reused

    def _store(
        self,
        lineage: Mapping[str, dict],
        staged: dict[ExportLayout, DataFrame],
        reused: Mapping[str, DataFrame],
        readings: facts.PartitionedReadings | None,
    ) -> dict[str, DataFrame]:
        """Write the dimensions in ``lineage`` concurrently, then the facts; return all tables."""
        stored = dict(reused)

        def write_dimension(name: str) -> DataFrame:
            inputs = staged | {CONSUMPTIONS: readings.keys} if readings else staged
            df = TABLES[name].build(*map(inputs.get, TABLES[name].exports))
            return self.table(name).replace(df, {"origin": lineage[name]})

        dim_names = [name for name in lineage if name in DIMENSIONS]
        stored.update(
            zip(dim_names, map_concurrently(self.spark, write_dimension, dim_names))
        )
        pending_facts = {
            name: origin for name, origin in lineage.items() if name in FACTS
        }
        if not readings:
            return stored | self._store_facts(pending_facts, staged, stored)

        # Accounts scale with the readings, so shuffle them once and co-partition each fact to match.
        fact_inputs = {
            layout: staged[layout]
            for name in pending_facts
            for layout in FACTS[name].exports
        }
        fact_inputs[CONSUMPTIONS] = readings.keys
        by_account = Placement.of(fact_inputs.values(), ["acct_nbr"])
        partitioned = {
            layout: by_account.with_key(by_account.place(df))
            for layout, df in fact_inputs.items()
        }
        keyed_readings = replace(readings, account_keys=partitioned[CONSUMPTIONS])
        with by_account.kept(
            by_account.place_lookup(stored["accounts"])
        ) as accounts_df:
            numbered = stored | {"accounts": accounts_df}
            return stored | self._store_facts(
                pending_facts, partitioned, numbered, keyed_readings
            )

    def _store_facts(
        self,
        lineage: Mapping[str, dict],
        staged: Mapping[ExportLayout, DataFrame],
        numbered: Mapping[str, DataFrame],
        readings: facts.PartitionedReadings | None = None,
    ) -> dict[str, DataFrame]:
        def write_fact(name: str) -> DataFrame:
            spec = TABLES[name]
            inputs = [
                *map(staged.get, spec.exports),
                *map(numbered.get, spec.dimensions),
            ]
            build_kwargs = {"keys": readings} if name == READING_FACT else {}
            df = spec.build(*inputs, **build_kwargs)
            metadata = {"origin": lineage[name], "numberings": self.numberings(name)}
            return self.table(name).replace(df, metadata)

        return dict(zip(lineage, map_concurrently(self.spark, write_fact, lineage)))

    def _load(
        self,
        exports_dir: str,
        rules: Mapping[ExportLayout, Rules],
        corrected: Mapping[ExportLayout, DataFrame],
        all_positions: bool,
    ) -> tuple[dict, dict]:
        """Return the raw and staged DataFrames of each export in ``rules``, keyed by layout."""
        loaded = {layout: corrected[layout] for layout in rules if layout in corrected}
        staged = {}

        def load_and_stage(layout: ExportLayout) -> None:
            if layout not in corrected:
                strict = rules[layout].strict
                with_positions = all_positions or layout is REQUESTS
                loaded[layout] = load_export(
                    self.spark, exports_dir, layout, strict, with_positions
                )
            staged[layout] = stage(loaded[layout], layout, rules[layout])

        map_concurrently(self.spark, load_and_stage, rules)
        return loaded, staged

    def _origins(
        self,
        exports_dir: str,
        names: Sequence[str],
        rules: Rules,
        corrected: Mapping[ExportLayout, DataFrame],
    ) -> dict[str, dict]:
        """Return each table's lineage: the input fingerprints and options its files depend on."""

        def compute_fingerprint(layout: ExportLayout) -> str:
            if layout not in corrected:
                return fingerprint_export(self.spark, exports_dir, layout)
            return str(checksum(corrected[layout]).first()[0])

        layouts = get_required_exports(names)
        fingerprints = dict(
            zip(layouts, map_concurrently(self.spark, compute_fingerprint, layouts))
        )

        def build_lineage(name: str) -> dict:
            options = {
                "format": self.file_format,
                "repairs": repr(rules.request_repairs),
            }
            if name in FACTS and THEFTS in TABLES[name].exports:
                options["filler"] = rules.theft_date_filler
            return options | {
                layout.table: fingerprints[layout]
                for layout in get_required_exports([name])
            }

        return {name: build_lineage(name) for name in names}

    def _has_current_ids(self, name: str) -> bool:
        return self.table(name).current().notes.get(
            "numberings", {}
        ) == self.numberings(name)


def checksum(df: DataFrame) -> DataFrame:
    """Compute a checksum of the schema and all values, independent of row order."""
    hash_inputs = [lit(df.schema.simpleString())]
    for name, dtype in df.dtypes:
        column = col(quoted(name))
        # xxhash64 skips nulls and treats -0.0 as 0.0. A null flag and a string cast distinguish them.
        hash_inputs += [
            column.isNull(),
            column if dtype in ("bigint", "date") else column.cast("string"),
        ]
    return df.agg(F.sum(xxhash64(*hash_inputs).cast("decimal(20)")).alias("checksum"))


def compute_table_stats(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count and exact id sum, as a checksum for comparing builds."""

    def select_row_stats(name: str, df: DataFrame) -> DataFrame:
        ids_expr = " + ".join(
            f"ifnull({c}, 0)" for c in df.columns if c.endswith("_id")
        )
        return df.selectExpr(
            f"{names.index(name)} AS number", "1 AS rows", f"{ids_expr} AS ids"
        )

    names = list(TABLES)
    zero_rows = [(names.index(name), 0, 0) for name in tables]
    zeros_df = create_literal_table(spark, zero_rows, "number int, rows int, ids long")
    # Summing 16-bit chunks avoids overflow and is much cheaper than a single decimal sum.
    id_sum_expr = " + ".join(
        f"cast(sum(shiftright(ids, {shift}) & 65535) AS decimal(20)) * {1 << shift}"
        for shift in range(0, 64, 16)
    )
    aggs = [
        F.sum("rows").alias("row_count"),
        expr(id_sum_expr).cast("decimal(38)").alias("id_sum"),
    ]
    totals_df = (
        union_all([zeros_df, *map(select_row_stats, tables, tables.values())])
        .groupBy("number")
        .agg(*aggs)
    )
    return totals_df.select(
        get(lit([TABLES[name].layer for name in names]), "number").alias("layer"),
        get(lit(names), "number").alias("table_name"),
        "row_count",
        "id_sum",
    )


def summarize_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``compute_table_stats`` with ``id_sum`` cast to bigint, or null on overflow."""
    return compute_table_stats(spark, tables).withColumn(
        "id_sum", col("id_sum").try_cast("bigint")
    )


def with_previous_stats(stats_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add the previous stats as ``earlier_rows`` and ``earlier_id_sum``, using 0 for new tables."""
    renamed_df = previous_df.drop("layer").toDF(
        "table_name", "earlier_rows", "earlier_id_sum"
    )
    return stats_df.join(renamed_df, "table_name", "left").fillna(0)


def build_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str | None = None,
) -> DataFrame:
    """Build all fifteen tables from the exports and return a summary of the written data."""
    result = Warehouse(spark, output, file_format).build(folder, rules=rules)
    return summarize_tables(spark, result.stored)


def measure_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and exact id sum of each warehouse table in ``folder``."""
    return compute_table_stats(spark, Warehouse(spark, folder).stored())


def resume_warehouse_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str | None = None,
) -> DataFrame:
    """Resume an interrupted build and report whether each table was kept or built."""
    result = Warehouse(spark, output, file_format).build(
        folder, rules=rules, resume=True
    )
    action = when(col("table_name").isin(result.kept), "kept").otherwise("built")
    return summarize_tables(spark, result.stored).select(
        "table_name", action.alias("action"), "row_count", "id_sum"
    )


def build_table(
    spark: SparkSession,
    folder: str,
    name: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str | None = None,
) -> DataFrame:
    """Write one table and its required dimensions, then read the table back."""
    return (
        Warehouse(spark, output, file_format).build(folder, [name], rules).stored[name]
    )


def dim_accounts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the accounts dimension, with a surrogate key for each account number in any export."""
    return build_table(spark, folder, "accounts", output)


def dim_meters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the meters dimension, with a surrogate key for each meter number in the readings."""
    return build_table(spark, folder, "meters", output)


def dim_methods(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the theft detection methods, with surrogate keys and English names."""
    return build_table(spark, folder, "methods", output)


def dim_places(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tampering points, with surrogate keys and English names."""
    return build_table(spark, folder, "places", output)


def dim_powers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the connection classes in use, with surrogate keys, phase and power."""
    return build_table(spark, folder, "powers", output)


def dim_rates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the tariffs in use, with surrogate keys and names."""
    return build_table(spark, folder, "rates", output)


def dim_suppliers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the suppliers referenced by contracts, with surrogate keys and names."""
    return build_table(spark, folder, "suppliers", output)


def dim_uses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the usage classes in use, with surrogate keys and names."""
    return build_table(spark, folder, "uses", output)


def fact_consumptions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the meter readings, with account, meter and tariff foreign keys."""
    return build_table(spark, folder, READING_FACT, output)


def fact_thefts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the theft cases that have a method and a place, with foreign keys and parsed dates."""
    return build_table(spark, folder, "factored_powerthefts", output, rules)


def fact_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the account records, with foreign keys and the test flag but without coordinates."""
    return build_table(spark, folder, "factored_records", output)


def fact_records_located(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the account records with foreign keys and coordinates, writing only the dimensions."""
    dim_names = FACTS["factored_records"].dimensions
    dims = Warehouse(spark, output).build(folder, dim_names, resume=True).stored
    return facts.build_located_records(
        load_staged(spark, folder, RECORDS), *map(dims.get, dim_names)
    )


def fact_locations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the distinct coordinates of each account."""
    return build_table(spark, folder, "factored_locations", output)


def fact_representations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the contracts that have a supplier, with current and next supplier foreign keys."""
    return build_table(spark, folder, "factored_representations", output, rules)


def fact_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the service requests, with account foreign keys."""
    return build_table(spark, folder, "factored_requests", output, rules)


def fact_tests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the account holders to be scored, with account foreign keys."""
    return build_table(spark, folder, "tests", output)


def _resolve_build_order(names: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(
            table for name in names for table in (*TABLES[name].dimensions, name)
        )
    )


JOBS = [
    build_warehouse,
    resume_warehouse_build,
    measure_warehouse,
    dim_accounts,
    dim_meters,
    dim_methods,
    dim_places,
    dim_powers,
    dim_rates,
    dim_suppliers,
    dim_uses,
    fact_consumptions,
    fact_thefts,
    fact_records,
    fact_records_located,
    fact_locations,
    fact_representations,
    fact_requests,
    fact_tests,
]
