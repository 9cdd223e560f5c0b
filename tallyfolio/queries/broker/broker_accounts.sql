WITH answers AS (
    SELECT owner, try(json_extract(body, '$.payload.accounts')) AS entries
    FROM account_payloads
    WHERE json_type(entries) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT owner, entry ->> 'broker_account_type' AS broker_account_type, entry ->> 'broker_account_id' AS account
FROM answers, unnest(entries::JSON[]) WITH ORDINALITY AS listed(entry, place)
WHERE broker_account_type IS NOT NULL AND account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner, broker_account_type ORDER BY place DESC) = 1
