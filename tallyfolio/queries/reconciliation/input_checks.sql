-- Rows of one key are told apart by their variant: the whole row where copies are allowed, else its place.
WITH lines(table_name, key, variant, needed) AS (
    SELECT 'raw_operations', to_json([account, id, received_at::VARCHAR]), to_json(feed),
           account || id || received_at
    FROM raw_operations AS feed
    UNION ALL SELECT 'instruments', to_json(figi), to_json(row_number() OVER ()), figi FROM instruments
    UNION ALL SELECT 'quotes', NULL, NULL, isin || dt FROM quotes
    UNION ALL SELECT 'quote_files', to_json(file_name), to_json(row_number() OVER ()), file_name || content
    FROM quote_files
    UNION ALL SELECT 'ledger_files', to_json(file_path), to_json(row_number() OVER ()), file_path || content
    FROM ledger_files
    UNION ALL SELECT log, to_json(fetch_id), to_json(row_number() OVER ()), request || fetch_id || fetched_at
    FROM (
        SELECT 'account_payloads' AS log, fetch_id, fetched_at, owner AS request FROM account_payloads
        UNION ALL SELECT 'balance_payloads', fetch_id, fetched_at, account FROM balance_payloads
        UNION ALL SELECT 'operation_payloads', fetch_id, fetched_at, account FROM operation_payloads
        UNION ALL SELECT 'searches', fetch_id, fetched_at, isin || kind FROM searches
        UNION ALL SELECT 'charts', fetch_id, fetched_at, isin FROM charts
        UNION ALL SELECT 'instrument_pages', fetch_id, fetched_at, isin FROM instrument_pages
    )
), keys AS (
    SELECT table_name, count(*) AS size, count(*) - count(needed) AS incomplete, count(DISTINCT variant) AS variants
    FROM lines
    GROUP BY table_name, key
)
SELECT table_name, sum(size)::BIGINT AS row_count, sum(incomplete)::BIGINT AS incomplete_rows,
       count(*) FILTER (variants > 1) AS ambiguous_keys
FROM keys
GROUP BY table_name
