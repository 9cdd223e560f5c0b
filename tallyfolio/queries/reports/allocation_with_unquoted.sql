-- uses: trade_implied_quotes, prepare_trades
WITH all_quotes AS (
    FROM quotes ANTI JOIN trade_implied_quotes USING (isin)
    UNION ALL BY NAME SELECT * EXCLUDE (date), date::TIMESTAMP AS dt FROM trade_implied_quotes
)
FROM (WITH quotes AS (FROM all_quotes) FROM ({allocation_by_type given prepare_trades}))
