-- uses: broker_ledger_export
WITH settled_ledger AS (
    FROM broker_ledger_export
), refreshed_store AS (
    {quote_history_refresh given settled_ledger}
), last_valued AS (
    WITH quotes AS (SELECT * EXCLUDE (refreshed) FROM refreshed_store)
    FROM ({position_valuation given settled_ledger})
    QUALIFY row_number() OVER (PARTITION BY account, isin ORDER BY date DESC, figi DESC, instrument_type DESC) = 1
)
SELECT account, isin, operations, coalesce(prices, 0) AS quotes, date AS last_date, quantity, buy_price, close_price,
       asset_type, profit_money
FROM (SELECT account, isin, count(*) AS operations FROM settled_ledger WHERE isin IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT isin, count(*) AS prices FROM refreshed_store GROUP BY ALL) USING (isin)
LEFT JOIN last_valued USING (account, isin)
