"""DuckDB reference queries for the data entry error audits, run against the raw tables."""

from meterhouse.plans.staging_sql import ISO_DATE_TEMPLATE, STAGING_CTES
from meterhouse.plans.warehouse_sql import WAREHOUSE_CTES

REPAIRED_CELLS = """
SELECT 'raw_thefts' AS source_table, acct_nbr, successor, column_name, old_value,
    '1985-1-1' AS new_value
FROM raw_thefts
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (initial_detection_date, detection_date))
WHERE old_value IS NULL
UNION ALL
SELECT 'raw_representations', acct_nbr, successor, column_name, old_value, 'π'
FROM raw_representations UNPIVOT (old_value FOR column_name IN (supplier, supplier_to))
WHERE file_split = 'train' AND old_value = 'Π'
UNION ALL
SELECT 'raw_representations', acct_nbr, successor, 'start_date', start_date,
    '1999' || start_date[5:]
FROM raw_representations WHERE file_split = 'train' AND start_date IN ('1199-11-22', '1199-12-08')
UNION ALL
SELECT 'raw_requests', acct_nbr, successor, 'completion_date', completion_date::VARCHAR,
    '2014-03-04'
FROM raw_requests
WHERE file_split = 'train' AND file_row = 1806225 AND completion_date IS DISTINCT FROM '2014-03-04'
"""

MISSPELLED_ACCOUNTS = rf"""{WAREHOUSE_CTES},
misspelled AS (
    SELECT acct_nbr, count(*) AS row_count,
        if(
            regexp_full_match(acct_nbr, ' *[0-9]{{1,11}}(\.0)? *'),
            printf('%011d', TRY_CAST(acct_nbr AS BIGINT)), NULL
        ) AS meant
    FROM mentions WHERE NOT regexp_full_match(acct_nbr, '[0-9]{{11}}') GROUP BY acct_nbr
)
SELECT *, EXISTS (FROM records r WHERE r.acct_nbr = meant) AS has_record FROM misspelled
"""

YEAR_FIRST_DATES = f"""{STAGING_CTES}
SELECT acct_nbr, successor, column_name, date_text, {ISO_DATE_TEMPLATE.format("start")} AS meant,
    parsed AS read_as
FROM (
    SELECT *, array_to_string(string_split(ltrim(masked, '-'), '-')[:3], '-') AS start
    FROM raw_thefts UNPIVOT (date_text FOR column_name IN (initial_detection_date, detection_date))
    JOIN typed_dates USING (date_text)
)
WHERE meant IS NOT NULL
"""
