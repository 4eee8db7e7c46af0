"""DuckDB SQL queries for the geospatial reports, comparing raw-table accounts pairwise."""

# Opens a WITH clause that defines the located accounts and all account pairs within 500 m.
LOCATED_CTES = """
WITH RECURSIVE
located AS (
    SELECT acct_nbr, acct_wgs84_x AS x, acct_wgs84_y AS y,
        EXISTS (FROM raw_thefts t WHERE t.acct_nbr = r.acct_nbr) AS theft
    FROM raw_records r
    WHERE acct_nbr <> '' AND isfinite(x + y) AND abs(x) <= 180 AND abs(y) <= 90
        AND (x <> 0 OR y <> 0)
    QUALIFY row_number() OVER (PARTITION BY acct_nbr ORDER BY x, y) = 1
),
pairs AS (
    SELECT a.acct_nbr, a.theft, b.acct_nbr AS other, b.theft AS other_theft,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(a.y - b.y) / 2), 2)
            + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(a.x - b.x) / 2), 2)
        ))) AS metres
    FROM located a JOIN located b ON b.y BETWEEN a.y - 0.005 AND a.y + 0.005
    WHERE metres <= 500
)"""

THEFT_HOTSPOTS = f"""{LOCATED_CTES},
cells AS (
    SELECT floor(x * 100)::BIGINT AS cell_x, floor(y * 100)::BIGINT AS cell_y,
        count(*) AS account_count, count(*) FILTER (theft) AS theft_count
    FROM located GROUP BY ALL
)
SELECT c.*, sum(n.theft_count) / sum(n.account_count) AS area_rate
FROM cells c JOIN cells n ON abs(c.cell_x - n.cell_x) <= 1 AND abs(c.cell_y - n.cell_y) <= 1
GROUP BY ALL
"""

NEARBY_THEFTS = f"""{LOCATED_CTES}
SELECT acct_nbr, count(metres) AS theft_count, min(metres) AS nearest_m
FROM located LEFT JOIN (FROM pairs WHERE other_theft AND other <> acct_nbr) USING (acct_nbr)
GROUP BY acct_nbr
"""

THEFT_CLUSTERS = f"""{LOCATED_CTES},
near AS (SELECT acct_nbr, other FROM pairs WHERE theft AND other_theft),
cores AS (SELECT acct_nbr FROM near GROUP BY ALL HAVING count(*) >= 3),
to_core AS (FROM near WHERE other IN (FROM cores)),
reachable (acct_nbr, other) AS (
    FROM to_core
    UNION SELECT r.acct_nbr, t.other FROM reachable r JOIN to_core t ON t.acct_nbr = r.other
)
SELECT acct_nbr, acct_nbr IN (FROM cores) AS is_core, min(other) AS cluster_account
FROM located LEFT JOIN reachable USING (acct_nbr)
WHERE theft GROUP BY acct_nbr
"""

PROPAGATION_STEP_CTES = "".join(f""",
step_{step} AS (
    SELECT l.acct_nbr, count(s.risk) AS neighbour_count,
        l.theft::INTEGER / 2 + coalesce(avg(s.risk), 0) / 2 AS risk
    FROM located l
    LEFT JOIN neighbours n ON n.acct_nbr = l.acct_nbr
    LEFT JOIN step_{step - 1} s ON s.acct_nbr = n.other
    GROUP BY l.acct_nbr, l.theft
)""" for step in range(1, 11))

THEFT_RISK_SPREAD = f"""{LOCATED_CTES},
neighbours AS MATERIALIZED (FROM pairs WHERE metres <= 150 AND other <> acct_nbr),
step_0 AS (SELECT acct_nbr, theft::DOUBLE AS risk FROM located){PROPAGATION_STEP_CTES}
SELECT * FROM step_10
"""
