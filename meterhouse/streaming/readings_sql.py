"""DuckDB reference queries over the raw tables for the final output of the meter reading streams."""

from meterhouse.plans.selections_sql import SELECTION_CTES
from meterhouse.plans.warehouse_sql import WAREHOUSE_CTES

ENCODED_READINGS = f"{WAREHOUSE_CTES} SELECT * FROM encoded_readings"

# Meter ids are omitted because they depend on arrival order.
METERS_WITHOUT_IDS = """
SELECT ms_meter_nbr, count(*) AS reading_count, min(measurement_date) AS first_date
FROM raw_consumptions GROUP BY ALL
"""

MONTHLY_ENERGY = f"""{SELECTION_CTES}
SELECT date_trunc('month', date)::DATE AS month_start, rate, count(*) AS reading_count,
    sum(energy) AS energy
FROM (SELECT DISTINCT * EXCLUDE (file_split, file_row) FROM usable) GROUP BY ALL
"""

METER_STATE = f"""{SELECTION_CTES}
SELECT acct_nbr, ms_meter_nbr, max(date) AS last_date, arg_max(energy, date) AS last_energy,
    count(*) FILTER (moved IS NULL OR date > moved) AS zero_run, zero_run >= 3 AS stalled
FROM (
    SELECT *, max(date) FILTER (energy > 0) OVER (PARTITION BY acct_nbr, ms_meter_nbr) AS moved
    FROM kept
)
GROUP BY acct_nbr, ms_meter_nbr
"""
