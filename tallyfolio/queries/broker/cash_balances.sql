WITH answers AS (
    SELECT account, fetched_at, try(json_extract(body, '$.payload.currencies')) AS entries
    FROM balance_payloads
    WHERE json_type(entries) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT account, place::INTEGER AS position, lower(entry ->> 'currency') AS currency,
       TRY_CAST(entry ->> 'balance' AS DECIMAL(24, 6)) AS balance, fetched_at
FROM answers, unnest(entries::JSON[]) WITH ORDINALITY AS listed(entry, place)
