"""DuckDB reference queries for the service request reports, run against the raw tables."""

from meterhouse.plans.selections_sql import SELECTION_CTES

REQUEST_TURNAROUND = f"""{SELECTION_CTES},
timed AS (
    SELECT type, year(startdate) AS request_year, status,
        if(status AND enddate >= startdate, enddate - startdate, NULL) AS days
    FROM requests WHERE startdate IS NOT NULL
),
ranked AS (
    SELECT *, count(days) OVER (PARTITION BY type, request_year ORDER BY days) AS at_most,
        count(days) OVER (PARTITION BY type, request_year) AS durations
    FROM timed
)
SELECT type, request_year, count(*) AS request_count, count(*) FILTER (status) AS completed_count,
    avg(days) AS mean_days, min(days) FILTER (at_most * 2 >= durations) AS median_days,
    min(days) FILTER (at_most * 10 >= durations * 9) AS p90_days
FROM ranked GROUP BY ALL
"""

REQUEST_BACKLOG = f"""{SELECTION_CTES},
counted AS (FROM requests WHERE startdate IS NOT NULL AND (enddate < startdate) IS NOT TRUE),
events AS (
    SELECT type, startdate AS event_date, 1 AS opens, 0 AS closes FROM counted
    UNION ALL SELECT type, enddate, 0, 1 FROM counted WHERE enddate IS NOT NULL
)
SELECT type, event_date, sum(opens)::BIGINT AS opened, sum(closes)::BIGINT AS closed,
    (sum(opened - closed) OVER (PARTITION BY type ORDER BY event_date))::BIGINT AS backlog
FROM events GROUP BY type, event_date
"""

READINGS_WHILE_DISCONNECTED = f"""{SELECTION_CTES},
with_cut AS (
    SELECT acct_nbr, ms_meter_nbr, date, successor, previous_date, (
        SELECT max(enddate) FROM requests r
        WHERE r.acct_nbr = p.acct_nbr AND r.successor = p.successor AND status
            AND type = 'discon' AND enddate <= previous_date
    ) AS cut_date, energy
    FROM periods p
)
SELECT * FROM with_cut c
WHERE energy > 0 AND cut_date IS NOT NULL AND NOT EXISTS (
    FROM requests r
    WHERE r.acct_nbr = c.acct_nbr AND r.successor = c.successor AND status
        AND type = 'recon' AND enddate BETWEEN cut_date AND date
)
"""
