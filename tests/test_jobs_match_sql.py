"""Every job with an exact result, against the plain SQL that states it."""

import pytest

from meterhouse.plans import (
    appending,
    audits,
    audits_sql,
    energy,
    energy_sql,
    geography,
    geography_sql,
    holders,
    holders_sql,
    increments,
    increments_sql,
    ingest,
    ingest_sql,
    losses,
    losses_sql,
    market,
    market_sql,
    publishing,
    publishing_sql,
    service,
    service_sql,
    sketches,
    sketches_sql,
    staging,
    staging_sql,
    typos,
    typos_sql,
    warehouse,
    warehouse_sql,
)
from meterhouse.streaming import readings, readings_sql, requests, requests_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    run_cases_concurrently,
    settings,
)

SQL_BY_JOB = {
    warehouse.build_warehouse: warehouse_sql.WAREHOUSE_SUMMARY,
    warehouse.dim_accounts: warehouse_sql.DIM_ACCOUNTS,
    warehouse.dim_meters: warehouse_sql.DIM_METERS,
    warehouse.dim_methods: warehouse_sql.DIM_METHODS,
    warehouse.dim_places: warehouse_sql.DIM_PLACES,
    warehouse.dim_powers: warehouse_sql.DIM_POWERS,
    warehouse.dim_rates: warehouse_sql.DIM_RATES,
    warehouse.dim_suppliers: warehouse_sql.DIM_SUPPLIERS,
    warehouse.dim_uses: warehouse_sql.DIM_USES,
    warehouse.fact_consumptions: warehouse_sql.FACT_CONSUMPTIONS,
    warehouse.fact_thefts: warehouse_sql.FACT_THEFTS,
    warehouse.fact_records: warehouse_sql.FACT_RECORDS,
    warehouse.fact_records_located: warehouse_sql.FACT_RECORDS_LOCATED,
    warehouse.fact_locations: warehouse_sql.FACT_LOCATIONS,
    warehouse.fact_representations: warehouse_sql.FACT_REPRESENTATIONS,
    warehouse.fact_requests: warehouse_sql.FACT_REQUESTS,
    warehouse.fact_tests: warehouse_sql.FACT_TESTS,
    publishing.export_readings_feather: publishing_sql.EXPORTED_READINGS,
    publishing.decode_feather_warehouse: publishing_sql.DECODED_READINGS,
    ingest.ingest_consumption_files: ingest_sql.TYPED_CONSUMPTIONS,
    ingest.ingest_record_files: ingest_sql.TYPED_RECORDS,
    ingest.ingest_representation_files: ingest_sql.TYPED_REPRESENTATIONS,
    ingest.ingest_request_files: ingest_sql.TYPED_REQUESTS,
    ingest.ingest_theft_files: ingest_sql.TYPED_THEFTS,
    ingest.check_file_headers: ingest_sql.HEADER_REPORT,
    ingest.quarantine_bad_lines: ingest_sql.BAD_LINES,
    ingest.union_common_columns: ingest_sql.COMMON_FIELDS,
    staging.clean_consumptions: staging_sql.CLEAN_CONSUMPTIONS,
    staging.clean_thefts: staging_sql.CLEAN_THEFTS,
    staging.clean_records: staging_sql.CLEAN_RECORDS,
    staging.clean_representations: staging_sql.CLEAN_REPRESENTATIONS,
    staging.clean_requests: staging_sql.CLEAN_REQUESTS,
    staging.clean_tests: staging_sql.CLEAN_TESTS,
    staging.clean_powers: staging_sql.CLEAN_POWERS,
    staging.clean_lookups: staging_sql.CLEAN_LOOKUPS,
    staging.parse_mixed_dates: staging_sql.PARSE_MIXED_DATES,
    staging.account_timeline: staging_sql.ACCOUNT_TIMELINE,
    holders.number_sorted_readings: holders_sql.NUMBERED_READINGS,
    increments.encode_known_accounts: increments_sql.REQUESTS_OF_KNOWN_ACCOUNTS,
    audits.audit_record_keys: audits_sql.REPEATED_RECORD_KEYS,
    audits.audit_location_keys: audits_sql.REPEATED_LOCATION_KEYS,
    audits.audit_unnamed_rates: audits_sql.UNNAMED_RATES,
    audits.audit_unnamed_suppliers: audits_sql.UNNAMED_SUPPLIERS,
    audits.profile_columns: audits_sql.COLUMN_PROFILE,
    audits.audit_lookup_coverage: audits_sql.LOOKUP_COVERAGE,
    audits.audit_row_balance: audits_sql.ROW_BALANCE,
    audits.audit_holder_links: audits_sql.HOLDER_INTEGRITY_CHECK,
    audits.audit_date_order: audits_sql.DATE_ORDER_CHECK,
    audits.audit_contract_chains: audits_sql.CONTRACT_CHAINS,
    audits.audit_reading_keys: audits_sql.DUPLICATE_READING_KEYS,
    increments.audit_id_drift: increments_sql.ID_DRIFT,
    increments.extend_account_ids: increments_sql.EXTENDED_ACCOUNT_IDS,
    increments.upsert_readings: increments_sql.LATEST_READINGS,
    readings.stream_fact_consumptions: readings_sql.ENCODED_READINGS,
    readings.stream_monthly_energy: readings_sql.MONTHLY_ENERGY,
    readings.stream_meter_state: readings_sql.METER_STATE,
    requests.stream_reconnections: requests_sql.RECONNECTIONS,
    energy.energy_rollup: energy_sql.ENERGY_ROLLUP,
    energy.reading_intervals: energy_sql.READING_INTERVALS,
    energy.estimate_faulty_readings: energy_sql.COMPLETED_READINGS,
    energy.monthly_prorated_energy: energy_sql.MONTHLY_PRORATED_ENERGY,
    energy.tariff_history: energy_sql.TARIFF_HISTORY,
    energy.account_meter_groups: energy_sql.ACCOUNT_METER_GROUPS,
    market.supplier_energy: market_sql.SUPPLIER_ENERGY,
    market.supplier_market_share: market_sql.SUPPLIER_MARKET_SHARE,
    market.supplier_switches: market_sql.SUPPLIER_SWITCHES,
    service.request_turnaround: service_sql.REQUEST_TURNAROUND,
    service.request_backlog: service_sql.REQUEST_BACKLOG,
    service.readings_while_disconnected: service_sql.READINGS_WHILE_DISCONNECTED,
    losses.theft_losses_cube: losses_sql.THEFT_LOSSES_CUBE,
    losses.theft_rate_by_segment: losses_sql.THEFT_RATE_BY_SEGMENT,
    losses.theft_before_after: losses_sql.THEFT_BEFORE_AFTER,
    losses.consumption_drops: losses_sql.CONSUMPTION_DROPS,
    losses.peer_low_consumers: losses_sql.PEER_LOW_CONSUMERS,
    geography.theft_hotspots: geography_sql.THEFT_HOTSPOTS,
    geography.nearby_thefts: geography_sql.NEARBY_THEFTS,
    geography.theft_clusters: geography_sql.THEFT_CLUSTERS,
    geography.theft_risk_spread: geography_sql.THEFT_RISK_SPREAD,
    holders.holder_features: holders_sql.HOLDER_FEATURES,
    holders.split_drift: holders_sql.SPLIT_DRIFT,
    sketches.approx_heavy_keys: sketches_sql.HEAVY_KEYS,
    appending.append_delivered_readings: increments_sql.READING_FACT_WITH_DELIVERY,
    typos.audit_repairs: typos_sql.REPAIRED_CELLS,
    typos.audit_account_spellings: typos_sql.MISSPELLED_ACCOUNTS,
    typos.audit_year_first_dates: typos_sql.YEAR_FIRST_DATES,
}


@pytest.fixture(
    scope="module", params=["small_tables", "awkward_tables", "empty_tables"]
)
def comparisons(spark, request):
    """Run the selected jobs on one folder, several at a time, since each leaves most cores idle.

    The awkward tables go by the routes for large ones, on which nothing may be broadcast.
    """
    tables = request.getfixturevalue(request.param)
    large = request.param == "awkward_tables"
    forbidden = [
        "CartesianProduct",
        "NestedLoop",
        "BatchEvalPython",
        *["Broadcast"] * large,
    ]

    def compare(job):
        result = job(spark, tables)
        assert_matches_sql(result, tables, SQL_BY_JOB[job])
        python = [] if "feather" in job.__name__ else ["MapInArrow", "MapInPandas"]
        assert not [
            step for step in forbidden + python if step in get_physical_plan(result)
        ]

    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected = dict.fromkeys(case.callspec.params["job"] for case in cases)
    with settings(spark, LARGE_TABLE_SETTINGS if large else {}):
        return run_cases_concurrently(compare, selected)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_the_job_gives_what_its_sql_gives(comparisons, job):
    comparisons[job].result()
