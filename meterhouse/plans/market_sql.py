"""DuckDB reference queries for the supplier reports, over the raw tables."""

from meterhouse.plans.selections_sql import SELECTION_CTES

SUPPLIER_ENERGY = f"""{SELECTION_CTES},
attributed AS (
    SELECT supplier, date, energy
    FROM usable u LEFT JOIN contracts c
        ON c.acct_nbr = u.acct_nbr AND c.successor = u.successor AND supplier IS NOT NULL
        AND startdate <= date AND coalesce(enddate, DATE 'infinity') > date
    QUALIFY row_number() OVER (
        PARTITION BY file_split, file_row ORDER BY startdate DESC, supplier
    ) = 1
)
SELECT supplier, date_trunc('month', date)::DATE AS month_start, count(*) AS reading_count,
    sum(energy) AS energy
FROM attributed GROUP BY ALL
"""

SUPPLIER_MARKET_SHARE = f"""{SELECTION_CTES},
signed AS (
    FROM contracts
    WHERE acct_nbr <> '' AND successor NOTNULL AND startdate NOTNULL AND supplier NOTNULL
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(startdate)), max(startdate)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM signed
)
SELECT month_start, supplier, count(DISTINCT (acct_nbr, successor)) AS holder_count,
    holder_count / sum(holder_count) OVER (PARTITION BY month_start) AS share
FROM months JOIN signed
    ON startdate <= month_start AND coalesce(enddate, DATE 'infinity') > month_start
GROUP BY month_start, supplier
"""

SUPPLIER_SWITCHES = f"""{SELECTION_CTES}
SELECT year(enddate) AS switch_year, supplier, next_supplier, count(*) AS switch_count,
    median(enddate - startdate)::DOUBLE AS median_days,
    switch_count / sum(switch_count) OVER (PARTITION BY switch_year, supplier) AS share
FROM (SELECT DISTINCT * FROM contracts)
WHERE acct_nbr <> '' AND successor NOTNULL AND supplier <> next_supplier AND enddate >= startdate
GROUP BY switch_year, supplier, next_supplier
"""
