"""DuckDB reference queries for the Feather jobs, over the raw tables."""

EXPORTED_READINGS = """
SELECT acct_nbr, successor, ms_meter_nbr, bs_rate AS rate, css_ms_hs_use AS energy,
    measurement_date AS date
FROM raw_consumptions
"""

DECODED_READINGS = """
SELECT acct_nbr, successor, ms_meter_nbr, c.bs_rate AS rate, description AS rate_name,
    css_ms_hs_use AS energy, measurement_date AS date
FROM raw_consumptions c LEFT JOIN raw_rates r ON r.bs_rate IS NOT DISTINCT FROM c.bs_rate
"""
