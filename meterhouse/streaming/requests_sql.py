"""DuckDB reference query over the raw tables for the final output of the service request stream."""

RECONNECTIONS = """
SELECT d.acct_nbr, d.successor, d.request_date AS discon_date, min(r.request_date) AS recon_date,
    recon_date - discon_date AS wait_days
FROM raw_requests d LEFT JOIN raw_requests r
    ON r.acct_nbr = d.acct_nbr AND r.successor = d.successor AND r.request_type = 'recon'
    AND r.request_date BETWEEN d.request_date AND d.request_date + 30
WHERE d.request_type = 'discon' AND d.acct_nbr <> '' AND d.successor IS NOT NULL
    AND d.request_date IS NOT NULL
GROUP BY d.acct_nbr, d.successor, d.request_date
"""
