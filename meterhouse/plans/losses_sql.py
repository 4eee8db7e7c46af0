"""DuckDB reference queries for the theft reports, over the raw tables."""

from meterhouse.plans.selections_sql import SELECTION_CTES

THEFT_LOSSES_CUBE = f"""{SELECTION_CTES}
SELECT grouping(method, place, found_year) AS rolled_up, method, place, found_year,
    count(*) AS case_count, sum(energy) FILTER (isfinite(energy)) AS energy
FROM (SELECT DISTINCT *, year(date) AS found_year FROM thefts)
GROUP BY CUBE (method, place, found_year) HAVING case_count > 0
"""

THEFT_RATE_BY_SEGMENT = f"""{SELECTION_CTES},
train AS (FROM holder_records WHERE file_split = 'train'),
segments AS (
    SELECT 'use' AS attribute, use AS segment, acct_nbr, successor, theft FROM train
    UNION SELECT 'power_name', power_name, acct_nbr, successor, theft FROM train
    UNION SELECT 'voltage', voltage, acct_nbr, successor, theft FROM train
)
SELECT attribute, segment, count(*) AS holder_count, count(*) FILTER (theft) AS theft_count,
    theft_count / holder_count AS theft_rate,
    theft_rate / (
        SELECT nullif(avg(theft::INTEGER), 0)
        FROM (SELECT DISTINCT acct_nbr, successor, theft FROM train)
    ) AS lift
FROM segments GROUP BY attribute, segment
"""

THEFT_BEFORE_AFTER = f"""{SELECTION_CTES},
found AS (
    SELECT acct_nbr, successor, min(date) AS found_date FROM thefts
    WHERE acct_nbr <> '' AND successor IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT acct_nbr, successor, found_date,
    count(energy) FILTER (found_date - date BETWEEN 0 AND 364) AS count_before,
    avg(energy) FILTER (found_date - date BETWEEN 0 AND 364) AS mean_before,
    count(energy) FILTER (date - found_date BETWEEN 1 AND 365) AS count_after,
    avg(energy) FILTER (date - found_date BETWEEN 1 AND 365) AS mean_after,
    mean_after / nullif(mean_before, 0) AS rebound
FROM found LEFT JOIN usable USING (acct_nbr, successor)
GROUP BY acct_nbr, successor, found_date
"""

CONSUMPTION_DROPS = f"""{SELECTION_CTES},
years AS (
    SELECT acct_nbr, successor, year(date) AS reading_year, avg(energy) AS mean_energy
    FROM holder_readings GROUP BY ALL HAVING count(*) >= 2
)
SELECT this.*, prior.mean_energy AS previous_mean, this.mean_energy / prior.mean_energy AS ratio
FROM years this JOIN years prior USING (acct_nbr, successor)
WHERE prior.reading_year = this.reading_year - 1 AND this.mean_energy < prior.mean_energy / 2
"""

PEER_LOW_CONSUMERS = f"""{SELECTION_CTES},
daily AS (
    SELECT acct_nbr, successor,
        sum(energy) FILTER (date > first_date) / (max(date) - min(date)) AS daily_energy
    FROM (
        SELECT *, min(date) OVER (PARTITION BY acct_nbr, successor) AS first_date
        FROM holder_readings
    )
    GROUP BY ALL HAVING max(date) > min(date)
),
peers AS (
    SELECT *, median(daily_energy) OVER class AS peer_median, count(*) OVER class AS size
    FROM (SELECT DISTINCT acct_nbr, successor, use, power_name FROM records)
    JOIN daily USING (acct_nbr, successor)
    WINDOW class AS (PARTITION BY use, power_name)
)
SELECT use, power_name, row_number() OVER (
    PARTITION BY use, power_name ORDER BY daily_energy, acct_nbr, successor
) AS peer_rank, acct_nbr, successor, daily_energy, peer_median
FROM peers WHERE size >= 5 AND daily_energy < peer_median / 2
QUALIFY peer_rank <= 20
"""
