"""DuckDB SQL queries for the energy reports, run against the raw tables."""

from meterhouse.plans.selections_sql import SELECTION_CTES

ENERGY_ROLLUP = f"""{SELECTION_CTES}
SELECT (3 - grouping(reading_year) - grouping(use) - grouping(rate))::BIGINT AS depth,
    reading_year, use, rate, count(*) AS reading_count,
    count(DISTINCT acct_nbr) AS account_count, sum(energy) AS energy
FROM (
    SELECT *, year(date) AS reading_year, (
        SELECT min(use) FROM records r WHERE r.acct_nbr IS NOT DISTINCT FROM u.acct_nbr
            AND r.successor IS NOT DISTINCT FROM u.successor
    ) AS use
    FROM usable u
)
GROUP BY ROLLUP (reading_year, use, rate) HAVING reading_count > 0
"""

READING_INTERVALS = f"""{SELECTION_CTES}
SELECT acct_nbr, ms_meter_nbr, date, energy, previous_date, period_days,
    energy / period_days AS daily_energy
FROM periods
"""

COMPLETED_READINGS = f"""{SELECTION_CTES},
newest AS (
    FROM readings WHERE acct_nbr <> '' AND ms_meter_nbr <> '' AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acct_nbr, ms_meter_nbr, date ORDER BY file_split, file_row DESC
    ) = 1
),
series AS (
    SELECT acct_nbr, ms_meter_nbr, date, if(isfinite(energy) AND energy >= 0, energy, NULL) AS kwh,
        date - lag(date) OVER (PARTITION BY acct_nbr, ms_meter_nbr ORDER BY date) AS days
    FROM newest
),
donors AS (FROM series WHERE kwh IS NOT NULL AND days IS NOT NULL),
estimated AS (
    SELECT s.*, s.days * (coalesce(a.kwh, 0) + coalesce(b.kwh, 0))
        / nullif(coalesce(a.days, 0) + coalesce(b.days, 0), 0) AS estimate
    FROM series s
    ASOF LEFT JOIN donors a
        ON a.acct_nbr = s.acct_nbr AND a.ms_meter_nbr = s.ms_meter_nbr AND s.date > a.date
    ASOF LEFT JOIN donors b
        ON b.acct_nbr = s.acct_nbr AND b.ms_meter_nbr = s.ms_meter_nbr AND s.date < b.date
)
SELECT acct_nbr, ms_meter_nbr, date, days AS period_days, coalesce(kwh, estimate) AS energy,
    CASE WHEN kwh IS NOT NULL THEN 'measured' WHEN estimate IS NULL THEN 'missing'
        ELSE 'estimated' END AS quality
FROM estimated
"""

MONTHLY_PRORATED_ENERGY = f"""{SELECTION_CTES}
SELECT acct_nbr, date_trunc('month', date - days_back::INTEGER)::DATE AS month_start,
    count(*) AS meter_days, sum(energy / period_days) AS energy
FROM (SELECT *, unnest(range(period_days)) AS days_back FROM periods)
GROUP BY ALL
"""

TARIFF_HISTORY = f"""{SELECTION_CTES},
rated AS (
    FROM readings WHERE date IS NOT NULL AND acct_nbr <> '' AND ms_meter_nbr <> '' AND rate <> ''
    QUALIFY row_number() OVER (
        PARTITION BY acct_nbr, ms_meter_nbr, date ORDER BY file_split, file_row DESC
    ) = 1
),
runs AS (
    SELECT acct_nbr, ms_meter_nbr, rate, min(date) AS valid_from, count(*) AS reading_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY acct_nbr, ms_meter_nbr ORDER BY date)
            - row_number() OVER (PARTITION BY acct_nbr, ms_meter_nbr, rate ORDER BY date) AS run
        FROM rated
    )
    GROUP BY acct_nbr, ms_meter_nbr, rate, run
)
SELECT acct_nbr, ms_meter_nbr, valid_from,
    lead(valid_from) OVER (PARTITION BY acct_nbr, ms_meter_nbr ORDER BY valid_from) AS valid_to,
    rate, reading_count
FROM runs
"""

ACCOUNT_METER_GROUPS = f"""{SELECTION_CTES},
installed AS (
    SELECT DISTINCT acct_nbr, nullif(ms_meter_nbr, '') AS meter FROM readings WHERE acct_nbr <> ''
),
reachable (acct_nbr, other) AS (
    SELECT acct_nbr, acct_nbr FROM installed
    UNION
    SELECT r.acct_nbr, b.acct_nbr
    FROM reachable r JOIN installed a ON a.acct_nbr = r.other JOIN installed b USING (meter)
)
SELECT r.acct_nbr, min(other) AS group_account, count(DISTINCT other) AS account_count,
    count(DISTINCT meter) AS meter_count
FROM reachable r JOIN installed i ON i.acct_nbr = r.other
GROUP BY ALL
"""
