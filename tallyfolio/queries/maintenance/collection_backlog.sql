-- uses: settled_ledger, broker_accounts, resolve_instruments, eligible_venues
WITH catalogues(catalogue, rank) AS (
    VALUES ('etf', 1), ('stock', 2), ('bond', 3), ('fund', 4)
), securities AS (
    SELECT DISTINCT isin, kind, coalesce(rank, 5) AS matched_rank
    FROM settled_ledger LEFT JOIN resolve_instruments USING (isin) LEFT JOIN catalogues ON catalogue = kind
    WHERE isin IS NOT NULL
), needed(request, request_key) AS (
    SELECT 'accounts', owner FROM account_payloads
    UNION SELECT unnest(['currencies', 'operations']), account FROM broker_accounts
    UNION SELECT 'instrument', figi FROM settled_ledger WHERE figi IS NOT NULL
    UNION SELECT catalogue || '_search', isin FROM securities JOIN catalogues ON rank < matched_rank
    UNION SELECT unnest(['chart', 'page']), isin FROM securities WHERE kind IN ('etf', 'fund')
    UNION SELECT 'chart', isin FROM securities JOIN eligible_venues USING (isin, kind)
), made(request, request_key, fetched_at, is_answered) AS (
    SELECT 'accounts', owner, fetched_at, try(json_type(body, '$.payload.accounts')) = 'ARRAY' FROM account_payloads
    UNION ALL SELECT 'currencies', account, fetched_at, try(json_type(body, '$.payload.currencies')) = 'ARRAY'
    FROM balance_payloads
    UNION ALL SELECT 'operations', account, fetched_at, try(json_type(body, '$.payload.operations')) = 'ARRAY'
    FROM operation_payloads
    UNION ALL SELECT 'instrument', figi, NULL, true FROM instruments
    UNION ALL SELECT kind || '_search', isin, fetched_at,
        try(json_type(body, '$.total')) IN ('BIGINT', 'UBIGINT') AND try(json_type(body, '$.currentResults')) = 'ARRAY'
    FROM searches
    UNION ALL SELECT 'chart', isin, fetched_at, try(json_type(body, '$[0].data')) = 'ARRAY' FROM charts
    UNION ALL SELECT 'page', isin, fetched_at, html IS NOT NULL FROM instrument_pages
)
SELECT request, request_key, count(fetched_at) AS attempts, max(fetched_at) AS last_attempt
FROM needed LEFT JOIN made USING (request, request_key)
GROUP BY request, request_key
HAVING bool_or(is_answered) IS NOT TRUE
