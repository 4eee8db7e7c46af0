"""DuckDB reference queries for the exact values that the sketch jobs estimate from raw tables."""

HEAVY_KEYS = """
SELECT column_name, key_value, count(*) AS row_count
FROM raw_consumptions UNPIVOT (key_value FOR column_name IN (acct_nbr, ms_meter_nbr, bs_rate))
GROUP BY ALL HAVING row_count * 200 >= (SELECT count(*) FROM raw_consumptions)
"""

EXACT_ACTIVE_METERS = """
SELECT grain, if(grain = 'all', NULL, date_trunc(grain, measurement_date))::DATE AS period_start,
    count(DISTINCT nullif(ms_meter_nbr, '')) AS meter_count,
    count(DISTINCT nullif(acct_nbr, '')) AS account_count
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM raw_consumptions)
WHERE measurement_date IS NOT NULL GROUP BY ALL
"""
