-- uses: daily_quotes, price_returns
SELECT quote.isin, quote.date AS last_quoted, move.date AS next_quoted,
       (coalesce(move.date, DATE '2024-07-01') - quote.date)::INTEGER AS gap_days, quote.close_price AS last_price
FROM daily_quotes AS quote LEFT JOIN price_returns AS move ON move.isin = quote.isin AND previous_date = quote.date
WHERE quote.close_price > 0 AND gap_days > 5
