"""DuckDB SQL queries for the analyst-facing tables, run against the raw tables."""

from meterhouse.plans.selections_sql import SELECTION_CTES

HOLDER_FEATURES = f"""{SELECTION_CTES}
SELECT acct_nbr, successor, test, if(test, NULL, caught) AS theft, capacity,
    coalesce(reading_count, 0) AS reading_count, coalesce(zero_count, 0) AS zero_count,
    coalesce(meter_count, 0) AS meter_count, first_date, last_date, energy_mean, energy_stddev,
    coalesce(request_count, 0) AS request_count, coalesce(discon_count, 0) AS discon_count,
    coalesce(supplier_count, 0) AS supplier_count
FROM (
    SELECT acct_nbr, successor, NOT bool_or(file_split = 'train') AS test,
        bool_or(theft) AS caught, max(capacity) FILTER (isfinite(capacity)) AS capacity
    FROM holder_records GROUP BY ALL
)
LEFT JOIN (
    SELECT acct_nbr, successor, count(*) AS reading_count,
        count(*) FILTER (energy = 0) AS zero_count,
        count(DISTINCT nullif(ms_meter_nbr, '')) AS meter_count, min(date) AS first_date,
        max(date) AS last_date, avg(energy) AS energy_mean, stddev_pop(energy) AS energy_stddev
    FROM usable GROUP BY ALL
) USING (acct_nbr, successor)
LEFT JOIN (
    SELECT acct_nbr, successor, count(*) AS request_count,
        count(*) FILTER (type = 'discon') AS discon_count
    FROM requests GROUP BY ALL
) USING (acct_nbr, successor)
LEFT JOIN (
    SELECT acct_nbr, successor, count(DISTINCT supplier) AS supplier_count
    FROM contracts GROUP BY ALL
) USING (acct_nbr, successor)
"""

SPLIT_DRIFT = """
WITH samples (column_name, value, train) AS (
    SELECT 'contract_capacity', contract_capacity, file_split = 'train' FROM raw_records
    UNION ALL SELECT 'acct_wgs84_x', acct_wgs84_x, file_split = 'train' FROM raw_records
    UNION ALL SELECT 'acct_wgs84_y', acct_wgs84_y, file_split = 'train' FROM raw_records
    UNION ALL SELECT 'css_ms_hs_use', css_ms_hs_use, train FROM raw_consumptions JOIN (
        SELECT acct_nbr, successor, bool_or(file_split = 'train') AS train
        FROM raw_records GROUP BY ALL
    ) USING (acct_nbr, successor)
),
shares AS (
    SELECT column_name, train,
        count(*) FILTER (train) OVER upto / nullif(count(*) FILTER (train) OVER whole, 0)
        - count(*) FILTER (NOT train) OVER upto / nullif(count(*) FILTER (NOT train) OVER whole, 0)
            AS gap
    FROM samples WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(*) FILTER (train) AS train_count,
    count(*) FILTER (NOT train) AS test_count, max(abs(gap)) AS ks_distance
FROM (
    SELECT unnest(['contract_capacity', 'acct_wgs84_x', 'acct_wgs84_y', 'css_ms_hs_use'])
        AS column_name
)
LEFT JOIN shares USING (column_name) GROUP BY column_name
"""

NUMBERED_READINGS = """
SELECT file_split, file_row, acct_nbr, successor, measurement_date, row_number() OVER (
    ORDER BY acct_nbr NULLS LAST, successor NULLS LAST, measurement_date NULLS FIRST,
        file_split, file_row
) - 1 AS reading_id
FROM raw_consumptions
"""
