"""DuckDB reference queries for the data quality checks, run against the raw tables."""

from meterhouse.plans.warehouse_sql import WAREHOUSE_CTES
from meterhouse.sources import layouts

FINDINGS_CTE = f"""{WAREHOUSE_CTES},
record_keys AS (
    SELECT * EXCLUDE (file_split) FROM records
    QUALIFY count(*) OVER (PARTITION BY acct_nbr, successor) > 1
),
location_keys AS (FROM factored_locations QUALIFY count(*) OVER (PARTITION BY account_id) > 1),
unnamed_rates AS (FROM rates WHERE rate_name IS NULL),
unnamed_suppliers AS (FROM suppliers WHERE supplier_name IS NULL)"""

REPEATED_RECORD_KEYS = f"{FINDINGS_CTE} SELECT * FROM record_keys"
REPEATED_LOCATION_KEYS = f"{FINDINGS_CTE} SELECT * FROM location_keys"
UNNAMED_RATES = f"{FINDINGS_CTE} SELECT * FROM unnamed_rates"
UNNAMED_SUPPLIERS = f"{FINDINGS_CTE} SELECT * FROM unnamed_suppliers"

FINDING_COUNTS = f"""{FINDINGS_CTE}
SELECT *, findings = 0 AS passed FROM (
    SELECT 'record_keys' AS check_name, count(*) AS findings FROM record_keys
    UNION ALL SELECT 'location_keys', count(*) FROM location_keys
    UNION ALL SELECT 'unnamed_rates', count(*) FROM unnamed_rates
    UNION ALL SELECT 'unnamed_suppliers', count(*) FROM unnamed_suppliers
)
"""

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{layout.table}' AS table_name, '{name}' AS column_name,
        replace(lower(typeof(min({name}))), 'varchar', 'string') AS column_type,
        count(*) AS row_count, count({name}) AS non_null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count
    FROM {layout.table}
    """ for layout in layouts.ALL_LAYOUTS for name in layout.table_types)

LOOKUP_COVERAGE = """
WITH cells (lookup_name, code, used) AS (
    SELECT 'rates', bs_rate, true FROM raw_consumptions
    UNION ALL SELECT 'powers', parno, true FROM raw_records
    UNION ALL SELECT 'uses', xrhsh, true FROM raw_records
    UNION ALL SELECT 'suppliers', supplier, true FROM raw_representations WHERE supplier NOTNULL
    UNION ALL SELECT 'suppliers', supplier_to, true FROM raw_representations
        WHERE supplier_to NOTNULL
    UNION ALL SELECT 'rates', bs_rate, false FROM raw_rates
    UNION ALL SELECT 'powers', parno, false FROM raw_powers
    UNION ALL SELECT 'uses', xrhsh, false FROM raw_uses
    UNION ALL SELECT 'suppliers', supplier, false FROM raw_suppliers
)
SELECT lookup_name, code, count(*) FILTER (used) AS used_count,
    count(*) FILTER (NOT used) AS listed_count,
    CASE WHEN listed_count = 0 THEN 'unknown' WHEN used_count = 0 THEN 'unused'
        WHEN listed_count > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM cells GROUP BY lookup_name, code
"""

ROW_BALANCE = f"""{WAREHOUSE_CTES},
counts (source_table, input_rows, dropped_rows, output_rows) AS (
    SELECT 'raw_consumptions', count(*), 0, (SELECT count(*) FROM factored_consumptions)
    FROM readings
    UNION ALL SELECT 'raw_records', count(*), 0, (SELECT count(*) FROM factored_records)
    FROM records
    UNION ALL SELECT 'raw_representations', count(*), count(*) FILTER (supplier IS NULL),
        (SELECT count(*) FROM factored_representations)
    FROM contracts
    UNION ALL SELECT 'raw_requests', count(*), 0, (SELECT count(*) FROM factored_requests)
    FROM requests
    UNION ALL SELECT 'raw_thefts', count(*), count(*) FILTER (method IS NULL OR place IS NULL),
        (SELECT count(*) FROM factored_powerthefts)
    FROM thefts
    UNION ALL SELECT 'raw_tests', count(*), 0, (SELECT count(*) FROM tests) FROM raw_tests
)
SELECT source_table, input_rows, dropped_rows,
    output_rows - input_rows + dropped_rows AS added_rows, output_rows
FROM counts
"""

HOLDER_INTEGRITY_CHECK = f"""{WAREHOUSE_CTES},
checked AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM records r WHERE r.acct_nbr IS NOT DISTINCT FROM m.acct_nbr
                AND r.successor IS NOT DISTINCT FROM m.successor
        ) THEN 'no_record'
        WHEN NOT EXISTS (
            FROM records r WHERE r.acct_nbr IS NOT DISTINCT FROM m.acct_nbr
                AND r.successor IS NOT DISTINCT FROM m.successor AND r.file_split = m.file_split
        ) THEN 'split_differs'
    END AS problem
    FROM mentions m WHERE source_table <> 'raw_records'
)
SELECT source_table, acct_nbr, successor, problem, count(*) AS row_count
FROM checked WHERE problem IS NOT NULL GROUP BY ALL
"""

DATE_ORDER_CHECK = f"""{WAREHOUSE_CTES}
SELECT * FROM (
    SELECT 'raw_requests' AS source_table, acct_nbr, successor, startdate, enddate FROM requests
    UNION ALL SELECT 'raw_representations', acct_nbr, successor, startdate, enddate FROM contracts
    UNION ALL SELECT 'raw_thefts', acct_nbr, successor, date, confirmdate FROM thefts
) WHERE enddate < startdate
"""

CONTRACT_CHAINS = f"""{WAREHOUSE_CTES},
chained AS (
    SELECT *, lead(startdate) OVER chain AS following_start,
        lead(supplier) OVER chain AS following_supplier
    FROM (
        SELECT DISTINCT acct_nbr, successor, startdate, enddate, supplier,
            next_supplier AS supplier_to
        FROM contracts
        WHERE acct_nbr <> '' AND successor NOTNULL AND startdate NOTNULL AND supplier NOTNULL
    )
    WINDOW chain AS (
        PARTITION BY acct_nbr, successor
        ORDER BY startdate, enddate NULLS LAST, supplier, supplier_to NULLS LAST
    )
)
SELECT *, CASE
    WHEN enddate IS NULL OR enddate > following_start THEN 'overlap'
    WHEN enddate < following_start THEN 'gap'
    WHEN supplier_to IS DISTINCT FROM following_supplier THEN 'wrong_next'
END AS problem
FROM chained WHERE following_start IS NOT NULL AND problem IS NOT NULL
"""

DUPLICATE_READING_KEYS = """
SELECT acct_nbr, successor, ms_meter_nbr, measurement_date, count(*) AS copies,
    count(DISTINCT (bs_rate, css_ms_hs_use)) AS versions,
    count(DISTINCT file_split) > 1 AS across_splits
FROM raw_consumptions GROUP BY ALL HAVING copies > 1
"""
