"""DuckDB reference queries for the ingestion jobs, over the ``export_lines`` table."""

from meterhouse.plans.staging_sql import ISO_DATE_TEMPLATE

# Shared CTEs that split each line into one cell per field and validate the cells.
CELLS_CTES = rf"""
WITH
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1),
        lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM export_lines
),
headers AS (
    SELECT dataset, file_name, line_no AS header_no, line_text AS header_text, fields AS names
    FROM split QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_no) = 1
),
needs (dataset, needed) AS (
    SELECT dataset, ['ACCT_NBR', 'SUCCESSOR'] || others FROM (VALUES
        ('consumptions', ['MS_METER_NBR', 'BS_RATE', 'CSS_MS_HS_USE', 'MEASUREMENT_DATE']),
        ('records', ['VOLTAGE', 'CONTRACT_CAPACITY', 'PARNO', 'XRHSH', 'ACCT_CONTROL',
            'ACCT_WGS84_X', 'ACCT_WGS84_Y']),
        ('representations', ['SUPPLIER', 'SUPPLIER_TO', 'START_DATE', 'END_DATE']),
        ('requests', ['REQUEST_TYPE', 'COMPL_REQUEST_STATUS', 'REQUEST_DATE', 'COMPLETION_DATE']),
        ('thefts', ['INITIAL_DETECTION_DATE', 'DETECTION_DATE', 'HMANAF', 'NON_REGISTERED_ENERGY',
            'ΣΗΜΕΙΟ_ΕΝΤΟΠΙΣΜΟΥ', 'ΤΡΟΠΟΣ_ΕΝΤΟΠΙΣΜΟΥ'])
    ) listed (dataset, others)
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_no) - 1 AS file_row
    FROM split JOIN headers USING (dataset, file_name)
    WHERE line_no > header_no AND line_text <> ''
),
texts AS (
    SELECT dataset, file_name, line_no, place, names[place] AS name,
        if(
            dataset IN ('thefts', 'representations')
                AND fields[place] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'),
            NULL, fields[place]
        ) AS text
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM lines)
),
cells AS (
    SELECT *, coalesce(text, '') <> '' AND NOT CASE
        WHEN name IN ('SUCCESSOR', 'ACCT_CONTROL')
            THEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN name IN ('CSS_MS_HS_USE', 'CONTRACT_CAPACITY', 'ACCT_WGS84_X', 'ACCT_WGS84_Y',
                'NON_REGISTERED_ENERGY')
            THEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        WHEN name IN ('MEASUREMENT_DATE', 'END_DATE', 'REQUEST_DATE', 'COMPLETION_DATE', 'HMANAF')
            THEN {ISO_DATE_TEMPLATE.format("text")} IS NOT NULL
        WHEN name = 'COMPL_REQUEST_STATUS' THEN text IN ('compl', 'incompl')
        ELSE true
    END AS malformed
    FROM texts
),
judged AS (
    SELECT *, CASE
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN first_malformed IS NOT NULL THEN 'bad_value'
    END AS reason
    FROM lines JOIN (
        SELECT dataset, file_name, line_no,
            map(list(name ORDER BY place), list(text ORDER BY place)) AS cell,
            arg_min(name, place) FILTER (malformed) AS first_malformed
        FROM cells GROUP BY ALL
    ) USING (dataset, file_name, line_no)
),
good AS (
    SELECT *, cell['ACCT_NBR'] AS acct_nbr, TRY_CAST(cell['SUCCESSOR'] AS BIGINT) AS successor
    FROM judged JOIN needs USING (dataset)
    WHERE reason IS NULL AND list_has_all(names, needed)
)"""

TYPED_CONSUMPTIONS = f"""{CELLS_CTES}
SELECT file_name, line_no, acct_nbr, successor, cell['MS_METER_NBR'] AS ms_meter_nbr,
    cell['BS_RATE'] AS bs_rate, TRY_CAST(cell['CSS_MS_HS_USE'] AS DOUBLE) AS css_ms_hs_use,
    TRY_CAST(cell['MEASUREMENT_DATE'] AS DATE) AS measurement_date
FROM good WHERE dataset = 'consumptions'
"""

TYPED_RECORDS = f"""{CELLS_CTES}
SELECT file_name, line_no, acct_nbr, successor, cell['VOLTAGE'] AS voltage,
    TRY_CAST(cell['CONTRACT_CAPACITY'] AS DOUBLE) AS contract_capacity, cell['PARNO'] AS parno,
    cell['XRHSH'] AS xrhsh, TRY_CAST(cell['ACCT_CONTROL'] AS BIGINT) AS acct_control,
    TRY_CAST(cell['ACCT_WGS84_X'] AS DOUBLE) AS acct_wgs84_x,
    TRY_CAST(cell['ACCT_WGS84_Y'] AS DOUBLE) AS acct_wgs84_y
FROM good WHERE dataset = 'records'
"""

TYPED_REPRESENTATIONS = f"""{CELLS_CTES}
SELECT file_name, line_no, acct_nbr, successor, cell['SUPPLIER'] AS supplier,
    cell['SUPPLIER_TO'] AS supplier_to, cell['START_DATE'] AS start_date,
    TRY_CAST(cell['END_DATE'] AS DATE) AS end_date
FROM good WHERE dataset = 'representations'
"""

TYPED_REQUESTS = f"""{CELLS_CTES}
SELECT file_name, line_no, file_row, acct_nbr, successor, cell['REQUEST_TYPE'] AS request_type,
    nullif(cell['COMPL_REQUEST_STATUS'], '') = 'compl' AS compl_request_status,
    TRY_CAST(cell['REQUEST_DATE'] AS DATE) AS request_date,
    TRY_CAST(cell['COMPLETION_DATE'] AS DATE) AS completion_date
FROM good WHERE dataset = 'requests'
"""

TYPED_THEFTS = f"""{CELLS_CTES}
SELECT file_name, line_no, acct_nbr, successor,
    cell['INITIAL_DETECTION_DATE'] AS initial_detection_date,
    cell['DETECTION_DATE'] AS detection_date, TRY_CAST(cell['HMANAF'] AS DATE) AS hmanaf,
    TRY_CAST(cell['NON_REGISTERED_ENERGY'] AS DOUBLE) AS non_registered_energy,
    cell['ΣΗΜΕΙΟ_ΕΝΤΟΠΙΣΜΟΥ'] AS place, cell['ΤΡΟΠΟΣ_ΕΝΤΟΠΙΣΜΟΥ'] AS method
FROM good WHERE dataset = 'thefts'
"""

HEADER_REPORT = f"""{CELLS_CTES}
SELECT dataset, file_name,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
    len(missing) = 0 AS accepted
FROM (
    SELECT dataset, file_name,
        list_filter(needed, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: name <> '' AND NOT list_contains(needed, name)) AS extra
    FROM headers JOIN needs USING (dataset)
)
"""

BAD_LINES = f"""{CELLS_CTES}
SELECT dataset, file_name, line_no, line_text, reason,
    if(reason = 'bad_value', first_malformed, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL
"""

COMMON_FIELDS = f"""{CELLS_CTES},
common AS (
    SELECT dataset,
        list_sort(list_reduce(list(names), lambda a, b: list_intersect(a, b))) AS column_names
    FROM headers GROUP BY dataset
)
SELECT dataset, file_name, line_no, column_names,
    list_transform(column_names, lambda name: fields[list_position(names, name)]) AS field_values
FROM lines JOIN common USING (dataset)
WHERE len(fields) = len(names) AND line_text <> header_text
"""
