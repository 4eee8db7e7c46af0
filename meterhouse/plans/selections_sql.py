"""DuckDB SQL for the filtering and deduplication shared by the reports, over the raw tables."""

from meterhouse.plans.staging_sql import STAGING_CTES

# Shared CTEs that define the staged tables and their filtered and deduplicated subsets.
SELECTION_CTES = f"""{STAGING_CTES},
usable AS (FROM readings WHERE date IS NOT NULL AND energy >= 0 AND isfinite(energy)),
holder_readings AS (FROM usable WHERE acct_nbr <> '' AND successor IS NOT NULL),
holder_records AS (
    SELECT *, EXISTS (
        FROM raw_thefts t WHERE t.acct_nbr = r.acct_nbr AND t.successor = r.successor
    ) AS theft
    FROM records r WHERE acct_nbr <> '' AND successor IS NOT NULL
),
kept AS (
    FROM usable WHERE acct_nbr <> '' AND ms_meter_nbr <> ''
    QUALIFY row_number() OVER (
        PARTITION BY acct_nbr, ms_meter_nbr, date ORDER BY file_split, file_row DESC
    ) = 1
),
periods AS (
    SELECT *, lag(date) OVER (PARTITION BY acct_nbr, ms_meter_nbr ORDER BY date) AS previous_date,
        date - previous_date AS period_days
    FROM kept
)"""
