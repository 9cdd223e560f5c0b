WITH answers AS (
    SELECT 'accounts' AS answer, fetch_id, owner AS request_key, fetched_at, body FROM account_payloads
    UNION ALL SELECT 'currencies', fetch_id, account, fetched_at, body FROM balance_payloads
    UNION ALL SELECT 'operations', fetch_id, account, fetched_at, body FROM operation_payloads
)
SELECT answer, fetch_id, request_key, fetched_at,
       CASE WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'not_json'
            ELSE 'unexpected_content' END AS reason
FROM answers
WHERE try(json_type(body, '$.payload.' || answer)) IS DISTINCT FROM 'ARRAY'
