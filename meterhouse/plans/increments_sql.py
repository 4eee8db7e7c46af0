"""DuckDB SQL queries for the results of an incremental load, run against the raw tables."""

from meterhouse.plans.ingest_sql import TYPED_CONSUMPTIONS
from meterhouse.plans.warehouse_sql import WAREHOUSE_CTES

BOTH_BUILDS_CTES = f"""{WAREHOUSE_CTES},
earlier AS (
    SELECT acct_nbr, row_number() OVER (ORDER BY acct_nbr NULLS LAST) - 1 AS old_id
    FROM (SELECT DISTINCT acct_nbr FROM mentions WHERE file_split = 'train')
),
both_builds AS (
    SELECT a.acct_nbr, old_id, account_id AS new_id
    FROM accounts a LEFT JOIN earlier e ON e.acct_nbr IS NOT DISTINCT FROM a.acct_nbr
)"""

ID_DRIFT = f"{BOTH_BUILDS_CTES} SELECT *, new_id - old_id AS shift FROM both_builds"

EXTENDED_ACCOUNT_IDS = f"""{BOTH_BUILDS_CTES}
SELECT row_number() OVER (ORDER BY old_id NULLS LAST, new_id) - 1 AS account_id, acct_nbr,
    old_id IS NULL AS is_new
FROM both_builds
"""

LATEST_READINGS = """
SELECT acct_nbr, successor, ms_meter_nbr, measurement_date, bs_rate AS rate,
    css_ms_hs_use AS energy, file_split, file_row
FROM raw_consumptions
WHERE acct_nbr <> '' AND successor NOTNULL AND ms_meter_nbr <> '' AND measurement_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY acct_nbr, successor, ms_meter_nbr, measurement_date
    ORDER BY file_split, file_row DESC
) = 1
"""

REQUESTS_OF_KNOWN_ACCOUNTS = """
SELECT file_split, file_row, known_account_id, successor, request_date
FROM raw_requests r LEFT JOIN (
    SELECT acct_nbr, row_number() OVER (ORDER BY acct_nbr NULLS LAST) - 1 AS known_account_id
    FROM (SELECT DISTINCT acct_nbr FROM raw_records)
) known ON known.acct_nbr IS NOT DISTINCT FROM r.acct_nbr
"""

READING_FACT_WITH_DELIVERY = f"""{WAREHOUSE_CTES},
delivered AS MATERIALIZED ({TYPED_CONSUMPTIONS}),
all_accounts AS (
    FROM accounts UNION ALL
    SELECT (SELECT count(*) FROM accounts) + row_number() OVER (ORDER BY acct_nbr) - 1, acct_nbr
    FROM (SELECT acct_nbr FROM delivered EXCEPT SELECT acct_nbr FROM accounts)
),
all_meters AS (
    FROM meters UNION ALL
    SELECT (SELECT count(*) FROM meters) + row_number() OVER (ORDER BY meter) - 1, meter
    FROM (SELECT ms_meter_nbr AS meter FROM delivered EXCEPT SELECT ms_meter_nbr FROM meters)
),
all_rates AS (
    SELECT rate_id, rate AS bs_rate FROM rates UNION ALL
    SELECT (SELECT count(*) FROM rates)
        + row_number() OVER (ORDER BY description NULLS FIRST, bs_rate) - 1, bs_rate
    FROM (SELECT bs_rate FROM delivered EXCEPT SELECT rate FROM rates)
    LEFT JOIN raw_rates USING (bs_rate)
)
SELECT * FROM factored_consumptions
UNION ALL
SELECT account_id, successor, rate_id, meter_id, css_ms_hs_use, measurement_date
FROM delivered
JOIN all_accounts USING (acct_nbr)
JOIN all_meters USING (ms_meter_nbr)
JOIN all_rates USING (bs_rate)
"""
