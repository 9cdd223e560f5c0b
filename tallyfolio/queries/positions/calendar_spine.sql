-- uses: prepare_trades
SELECT account, unnest(generate_series(min(date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date
FROM prepare_trades
GROUP BY account
