"""DuckDB SQL that derives the warehouse tables and their summary from the raw tables."""

from meterhouse.plans.staging_sql import STAGING_CTES

# Shared WITH clause that defines all fifteen warehouse tables as CTEs.
WAREHOUSE_CTES = f"""{STAGING_CTES},
mentions AS (
    SELECT 'raw_consumptions' AS source_table, acct_nbr, successor, file_split FROM raw_consumptions
    UNION ALL SELECT 'raw_records', acct_nbr, successor, file_split FROM raw_records
    UNION ALL SELECT 'raw_representations', acct_nbr, successor, file_split FROM raw_representations
    UNION ALL SELECT 'raw_requests', acct_nbr, successor, file_split FROM raw_requests
    UNION ALL SELECT 'raw_thefts', acct_nbr, successor, 'train' FROM raw_thefts
    UNION ALL SELECT 'raw_tests', acct_nbr, successor, 'test' FROM raw_tests
),
accounts AS (
    SELECT row_number() OVER (ORDER BY acct_nbr NULLS LAST) - 1 AS account_id, acct_nbr
    FROM (SELECT DISTINCT acct_nbr FROM mentions)
),
meters AS (
    SELECT row_number() OVER (ORDER BY ms_meter_nbr NULLS LAST) - 1 AS meter_id, ms_meter_nbr
    FROM (SELECT DISTINCT ms_meter_nbr FROM readings)
),
methods AS (
    SELECT row_number() OVER (ORDER BY method) - 1 AS method_id, method,
        CASE method
            WHEN 'ΑΓΝΩΣΤΟΣ' THEN 'unknown'
            WHEN 'Μέσω Καταμέτρησης (ΔΑΚ)' THEN 'measurer'
            WHEN 'Μέσω Λοιπών Εργασιών & Συντήρησης' THEN 'maintenance'
            WHEN 'Μέσω Στοχευμένων Ελέγχων' THEN 'spot check'
        END AS method_eng
    FROM (SELECT DISTINCT method FROM thefts WHERE method IS NOT NULL)
),
places AS (
    SELECT row_number() OVER (ORDER BY place) - 1 AS place_id, place,
        CASE place
            WHEN 'ΑΓΝΩΣΤΟ' THEN 'unknown'
            WHEN 'ΑΚΡΟΔΕΚΤΕΣ' THEN 'connectors'
            WHEN 'ΑΠΕΥΘΕΙΑΣ  ΑΠΟ ΤΟ ΔΙΚΤΥΟ' THEN 'network'
            WHEN 'ΚΙΒΩΤΙΟ ΔΟΚΙΜΩΝ' THEN 'test box'
            WHEN 'ΜΗΧΑΝΙΣΜΟΣ ΜΕΤΡΗΣΗΣ' THEN 'counter'
        END AS place_eng
    FROM (SELECT DISTINCT place FROM thefts WHERE place IS NOT NULL)
),
powers AS (
    SELECT row_number() OVER (
        ORDER BY k.power_name NULLS FIRST, power NULLS FIRST, description NULLS FIRST
    ) - 1 AS power_id, phase, power, description, k.power_name
    FROM (SELECT DISTINCT power_name FROM records) k
    LEFT JOIN power_classes l ON l.power_name IS NOT DISTINCT FROM k.power_name
),
rates AS (
    SELECT row_number() OVER (ORDER BY description NULLS FIRST, rate NULLS FIRST) - 1 AS rate_id,
        description AS rate_name, rate
    FROM (SELECT DISTINCT rate FROM readings)
    LEFT JOIN raw_rates ON bs_rate IS NOT DISTINCT FROM rate
),
suppliers AS (
    SELECT row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier) - 1 AS supplier_id,
        supplier_name, supplier
    FROM (SELECT supplier FROM contracts UNION SELECT next_supplier FROM contracts)
    LEFT JOIN raw_suppliers USING (supplier)
    WHERE supplier IS NOT NULL
),
uses AS (
    SELECT row_number() OVER (ORDER BY use NULLS LAST, description NULLS LAST) - 1 AS use_id,
        description AS use_name, use
    FROM (SELECT DISTINCT use FROM records)
    LEFT JOIN raw_uses ON xrhsh IS NOT DISTINCT FROM use
),
encoded_readings AS (
    SELECT file_split, file_row, account_id, successor, rate_id, meter_id, energy, date
    FROM readings r
    JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM r.acct_nbr
    JOIN meters m ON m.ms_meter_nbr IS NOT DISTINCT FROM r.ms_meter_nbr
    JOIN rates t ON t.rate IS NOT DISTINCT FROM r.rate
),
factored_consumptions AS (SELECT * EXCLUDE (file_split, file_row) FROM encoded_readings),
factored_powerthefts AS (
    SELECT account_id, successor, method_id, place_id, energy, date, confirmdate
    FROM filled_thefts t
    JOIN methods USING (method)
    JOIN places USING (place)
    JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM t.acct_nbr
),
located_records AS (
    SELECT account_id, successor, voltage, capacity, power_id, use_id, control, x, y, test
    FROM records r
    JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM r.acct_nbr
    JOIN powers p ON p.power_name IS NOT DISTINCT FROM r.power_name
    JOIN uses u ON u.use IS NOT DISTINCT FROM r.use
),
factored_records AS (SELECT * EXCLUDE (x, y) FROM located_records),
factored_locations AS (SELECT DISTINCT account_id, x, y FROM located_records),
factored_representations AS (
    SELECT account_id, successor, s.supplier_id, n.supplier_id AS next_supplier_id,
        startdate, enddate
    FROM contracts c
    JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM c.acct_nbr
    JOIN suppliers s ON s.supplier = c.supplier
    LEFT JOIN suppliers n ON n.supplier = c.next_supplier
),
factored_requests AS (
    SELECT account_id, successor, type, status, startdate, enddate
    FROM requests r JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM r.acct_nbr
),
tests AS (
    SELECT account_id, successor
    FROM raw_tests t JOIN accounts a ON a.acct_nbr IS NOT DISTINCT FROM t.acct_nbr
)"""

DIM_ACCOUNTS = f"{WAREHOUSE_CTES} SELECT * FROM accounts"
DIM_METERS = f"{WAREHOUSE_CTES} SELECT * FROM meters"
DIM_METHODS = f"{WAREHOUSE_CTES} SELECT * FROM methods"
DIM_PLACES = f"{WAREHOUSE_CTES} SELECT * FROM places"
DIM_POWERS = f"{WAREHOUSE_CTES} SELECT * FROM powers"
DIM_RATES = f"{WAREHOUSE_CTES} SELECT * FROM rates"
DIM_SUPPLIERS = f"{WAREHOUSE_CTES} SELECT * FROM suppliers"
DIM_USES = f"{WAREHOUSE_CTES} SELECT * FROM uses"
FACT_CONSUMPTIONS = f"{WAREHOUSE_CTES} SELECT * FROM factored_consumptions"
FACT_THEFTS = f"{WAREHOUSE_CTES} SELECT * FROM factored_powerthefts"
FACT_RECORDS = f"{WAREHOUSE_CTES} SELECT * FROM factored_records"
FACT_RECORDS_LOCATED = f"{WAREHOUSE_CTES} SELECT * FROM located_records"
FACT_LOCATIONS = f"{WAREHOUSE_CTES} SELECT * FROM factored_locations"
FACT_REPRESENTATIONS = f"{WAREHOUSE_CTES} SELECT * FROM factored_representations"
FACT_REQUESTS = f"{WAREHOUSE_CTES} SELECT * FROM factored_requests"
FACT_TESTS = f"{WAREHOUSE_CTES} SELECT * FROM tests"

WAREHOUSE_SUMMARY = f"""{WAREHOUSE_CTES}
SELECT if(table_name LIKE 'factored%', 'intermediate', 'primary') AS layer, table_name, row_count,
    coalesce(id_sum, 0)::BIGINT AS id_sum
FROM (
    SELECT 'accounts' AS table_name, count(*) AS row_count, sum(account_id) AS id_sum FROM accounts
    UNION ALL SELECT 'meters', count(*), sum(meter_id) FROM meters
    UNION ALL SELECT 'methods', count(*), sum(method_id) FROM methods
    UNION ALL SELECT 'places', count(*), sum(place_id) FROM places
    UNION ALL SELECT 'powers', count(*), sum(power_id) FROM powers
    UNION ALL SELECT 'rates', count(*), sum(rate_id) FROM rates
    UNION ALL SELECT 'suppliers', count(*), sum(supplier_id) FROM suppliers
    UNION ALL SELECT 'uses', count(*), sum(use_id) FROM uses
    UNION ALL SELECT 'tests', count(*), sum(account_id) FROM tests
    UNION ALL SELECT 'factored_consumptions', count(*), sum(account_id + rate_id + meter_id)
        FROM factored_consumptions
    UNION ALL SELECT 'factored_powerthefts', count(*), sum(account_id + method_id + place_id)
        FROM factored_powerthefts
    UNION ALL SELECT 'factored_records', count(*), sum(account_id + power_id + use_id)
        FROM factored_records
    UNION ALL SELECT 'factored_locations', count(*), sum(account_id) FROM factored_locations
    UNION ALL SELECT 'factored_representations', count(*),
        sum(account_id + supplier_id + coalesce(next_supplier_id, 0)) FROM factored_representations
    UNION ALL SELECT 'factored_requests', count(*), sum(account_id) FROM factored_requests
)
"""
