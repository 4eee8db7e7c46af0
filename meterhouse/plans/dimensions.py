"""Build the eight dimension tables from staged tables.

Surrogate keys are assigned in sort order, so they depend only on the set of values, not on input
order or duplicate input rows. A code that appears twice in its lookup table gets two keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterhouse.functions.values import map_labels
from meterhouse.operators.keys import (
    build_key_dimension,
    assign_surrogate_keys,
    build_observed_lookup,
)
from meterhouse.operators.ordering import nulls_first, nulls_last
from meterhouse.operators.unions import stack_columns

# English translations of the theft export labels. The network label contains a double space.
METHOD_TRANSLATIONS = {
    "ΑΓΝΩΣΤΟΣ": "unknown",
    "Μέσω Καταμέτρησης (ΔΑΚ)": "measurer",
    "Μέσω Λοιπών Εργασιών & Συντήρησης": "maintenance",
    "Μέσω Στοχευμένων Ελέγχων": "spot check",
}
PLACE_TRANSLATIONS = {
    "ΑΓΝΩΣΤΟ": "unknown",
    "ΑΚΡΟΔΕΚΤΕΣ": "connectors",
    "ΑΠΕΥΘΕΙΑΣ  ΑΠΟ ΤΟ ΔΙΚΤΥΟ": "network",
    "ΚΙΒΩΤΙΟ ΔΟΚΙΜΩΝ": "test box",
    "ΜΗΧΑΝΙΣΜΟΣ ΜΕΤΡΗΣΗΣ": "counter",
}


def accounts(*tables: DataFrame) -> DataFrame:
    """Build the account dimension from the account numbers in all given tables."""
    return build_key_dimension(tables, "acct_nbr", "account_id")


def meters(readings: DataFrame) -> DataFrame:
    """Build the meter dimension from the meter numbers in the readings."""
    return build_key_dimension([readings], "ms_meter_nbr", "meter_id")


def methods(thefts: DataFrame) -> DataFrame:
    """Build the dimension of theft detection methods, excluding nulls."""
    return _build_label_dimension(thefts, "method", METHOD_TRANSLATIONS)


def places(thefts: DataFrame) -> DataFrame:
    """Build the dimension of tampering points, excluding nulls."""
    return _build_label_dimension(thefts, "place", PLACE_TRANSLATIONS)


def powers(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the dimension of connection classes in use, with ids ordered by code."""
    members_df = build_observed_lookup(records, lookup, "power_name")
    attributes_df = members_df.select("phase", "power", "description", "power_name")
    return assign_surrogate_keys(
        attributes_df, nulls_first("power_name", "power", "description"), "power_id"
    )


def rates(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the dimension of tariffs in use, with ids ordered by name and unnamed tariffs first."""
    members_df = build_observed_lookup(readings, lookup, "rate").select(
        "rate_name", "rate"
    )
    return assign_surrogate_keys(
        members_df, nulls_first("rate_name", "rate"), "rate_id"
    )


def suppliers(contracts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the dimension of non-null current and next suppliers, with ids ordered by name."""
    codes_df = stack_columns(
        contracts, ["supplier", "next_supplier"], "supplier"
    ).dropna()
    members_df = build_observed_lookup(codes_df, lookup, "supplier").select(
        "supplier_name", "supplier"
    )
    return assign_surrogate_keys(
        members_df, nulls_first("supplier_name", "supplier"), "supplier_id"
    )


def uses(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the dimension of usage classes in use, with ids ordered lexicographically by code."""
    members_df = build_observed_lookup(records, lookup, "use").select("use_name", "use")
    return assign_surrogate_keys(members_df, nulls_last("use", "use_name"), "use_id")


def _build_label_dimension(
    thefts: DataFrame, label_column: str, translations: Mapping[str, str]
) -> DataFrame:
    dimension_df = build_key_dimension(
        [thefts.dropna(subset=label_column)], label_column, f"{label_column}_id"
    )
    return dimension_df.withColumn(
        f"{label_column}_eng", map_labels(label_column, translations)
    )
