"""DuckDB reference queries for the staging jobs, run against the raw tables."""

# SQL expression template that parses ``{0}``, a string in yyyy-M-d format, as a date.
ISO_DATE_TEMPLATE = """CASE
    WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND year(TRY_CAST({0} AS DATE)) BETWEEN 1678 AND 2261
    THEN TRY_CAST({0} AS DATE) END"""

# Shared CTEs that define the staged tables. Queries append their own CTEs and a final SELECT.
STAGING_CTES = f"""
WITH RECURSIVE
date_texts AS (
    SELECT date_text, regexp_replace(date_text, '[^0-9]', '-', 'g') AS masked
    FROM (
        SELECT initial_detection_date AS date_text FROM raw_thefts
        UNION SELECT detection_date FROM raw_thefts
        UNION SELECT '1985-1-1'
    )
),
date_parts AS (
    SELECT date_text, masked, TRY_CAST(part.d AS BIGINT) AS day_part,
        TRY_CAST(part.m AS BIGINT) AS month_part, TRY_CAST(part.y AS BIGINT) AS year_part
    FROM (
        SELECT *, regexp_extract(
            masked, '([0-9]{{1,2}})-?([0-9]{{1,2}})-?([0-9]{{2,4}})', ['d', 'm', 'y']
        ) AS part
        FROM date_texts
    )
),
typed_dates AS (
    SELECT * EXCLUDE (y), CASE WHEN y BETWEEN 1678 AND 2261
        THEN TRY_CAST(y || '-' || month_part || '-' || day_part AS DATE) END AS parsed
    FROM (SELECT *, if(year_part < 100, year_part + 2000, year_part) AS y FROM date_parts)
),
thefts AS (
    SELECT t.*, found.parsed AS date, confirmed.parsed AS confirmdate,
        non_registered_energy AS energy, simeio_entopismou AS place, tropos_entopismou AS method
    FROM raw_thefts t
    LEFT JOIN typed_dates found ON found.date_text = initial_detection_date
    LEFT JOIN typed_dates confirmed ON confirmed.date_text = detection_date
),
filled_thefts AS (
    SELECT acct_nbr, successor, found.parsed AS date, confirmed.parsed AS confirmdate,
        energy, place, method
    FROM thefts
    JOIN typed_dates found ON found.date_text = coalesce(initial_detection_date, '1985-1-1')
    JOIN typed_dates confirmed ON confirmed.date_text = coalesce(detection_date, '1985-1-1')
),
readings AS (
    SELECT acct_nbr, successor, ms_meter_nbr, bs_rate AS rate, css_ms_hs_use AS energy,
        measurement_date AS date, file_split, file_row
    FROM raw_consumptions
),
records AS (
    SELECT acct_nbr, successor, if(voltage IN ('LOW', 'MED'), voltage, NULL) AS voltage,
        contract_capacity AS capacity, parno AS power_name, xrhsh AS use, acct_control AS control,
        acct_wgs84_x AS x, acct_wgs84_y AS y, file_split = 'test' AS test, file_split
    FROM raw_records
),
contracts AS (
    SELECT acct_nbr, successor,
        if(file_split = 'train' AND supplier = 'Π', 'π', supplier) AS supplier,
        if(file_split = 'train' AND supplier_to = 'Π', 'π', supplier_to) AS next_supplier,
        CASE
            WHEN file_split = 'train' AND start_date = '1199-11-22' THEN DATE '1999-11-22'
            WHEN file_split = 'train' AND start_date = '1199-12-08' THEN DATE '1999-12-08'
            ELSE {ISO_DATE_TEMPLATE.format("start_date")}
        END AS startdate,
        end_date AS enddate
    FROM raw_representations
),
requests AS (
    SELECT file_split, file_row, acct_nbr, successor,
        coalesce(nullif(request_type, ''), 'unknown') AS type,
        CASE compl_request_status WHEN 'compl' THEN true WHEN 'incompl' THEN false END AS status,
        request_date AS startdate,
        if(file_split = 'train' AND file_row = 1806225, DATE '2014-03-04', completion_date)
            AS enddate
    FROM raw_requests
),
power_classes AS (
    SELECT nullif(regexp_extract(description, '(Μονοφασική|Τριφασική) ', 1), '') AS phase,
        TRY_CAST(regexp_extract(description, '(Μονοφασική|Τριφασική) ([0-9]*)', 2) AS BIGINT)
            AS power,
        description, parno AS power_name
    FROM raw_powers
)"""

CLEAN_CONSUMPTIONS = (
    f"{STAGING_CTES} SELECT * EXCLUDE (file_split, file_row) FROM readings"
)
CLEAN_RECORDS = f"{STAGING_CTES} SELECT * EXCLUDE (file_split) FROM records"
CLEAN_REPRESENTATIONS = f"{STAGING_CTES} SELECT * FROM contracts"
CLEAN_REQUESTS = f"{STAGING_CTES} SELECT * FROM requests"
CLEAN_THEFTS = f"{STAGING_CTES} SELECT * FROM filled_thefts"
CLEAN_TESTS = "SELECT acct_nbr, successor FROM raw_tests"

CLEAN_POWERS = f"""{STAGING_CTES}
SELECT row_number() OVER (
    ORDER BY phase = 'Τριφασική' NULLS LAST, power NULLS LAST, description NULLS LAST,
        power_name NULLS LAST
) - 1 AS sort_position, *
FROM power_classes
"""

CLEAN_LOOKUPS = """
SELECT 'rates' AS lookup_name,
    row_number() OVER (ORDER BY bs_rate NULLS LAST, description NULLS LAST) - 1 AS sort_position,
    bs_rate AS code, description AS label
FROM raw_rates
UNION ALL
SELECT 'suppliers',
    row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier NULLS FIRST) - 1,
    supplier, supplier_name
FROM raw_suppliers
UNION ALL
SELECT 'uses', row_number() OVER (ORDER BY xrhsh NULLS LAST, description NULLS LAST) - 1,
    xrhsh, description
FROM raw_uses
"""

PARSE_MIXED_DATES = f"""{STAGING_CTES}
SELECT date_text, count(*) AS occurrences, masked, day_part, month_part, year_part, parsed
FROM (SELECT unnest([initial_detection_date, detection_date]) AS date_text FROM raw_thefts)
JOIN typed_dates USING (date_text)
GROUP BY ALL
"""

ACCOUNT_TIMELINE = f"""{STAGING_CTES}
SELECT acct_nbr, successor, 'reading' AS kind, date AS event_date, NULL::DATE AS end_date,
    rate AS detail, ms_meter_nbr AS meter, energy
FROM readings
UNION ALL
SELECT acct_nbr, successor, 'request', request_date, completion_date, request_type, NULL, NULL
FROM raw_requests
UNION ALL
SELECT acct_nbr, successor, 'theft', date, confirmdate, method, NULL, energy FROM thefts
"""
