-- DuckDB would respell bare amounts, so they are quoted before they are read.
SELECT account, fetched_at,
       try(json_extract(
           regexp_replace(body, '("(?:price|payment|quantity|quantity_executed|value)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'),
           '$.payload.operations')) AS entries
FROM operation_payloads
WHERE json_valid(body) AND json_type(entries) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY account ORDER BY fetched_at DESC, fetch_id DESC) = 1
