-- uses: daily_cash_positions, splits_table, currency_rates, daily_quotes, trade_implied_quotes
WITH calendar AS (
    SELECT account, unnest(generate_series(min(date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM daily_cash_positions
    GROUP BY account
), changes AS (
    SELECT account, isin, currency, dt::DATE AS since,
           TRY_CAST(if(operation_type = 'sell', -1, 1) * quantity_executed * coalesce((
               SELECT product(ratio)
               FROM splits_table WHERE problem IS NULL AND isin = instruments.isin AND date >= dt::DATE
           ), 1) AS DECIMAL(18, 6))::DECIMAL(24, 6) AS change
    FROM current_operations JOIN instruments USING (figi)
    WHERE status = 'done' AND operation_type IN ('buy', 'buy_card', 'sell') AND currency IN ('rub', 'usd', 'eur')
      AND isin IS NOT NULL
    UNION ALL SELECT account, NULL, currency, date, flow FROM daily_cash_positions
), assets AS (
    SELECT account, date, isin, currency, sum(change) AS quantity
    FROM calendar JOIN changes USING (account)
    WHERE since <= date
    GROUP BY ALL
    HAVING isin IS NULL OR quantity > 0
), prices AS (
    SELECT isin, date, close_price, true AS is_quoted FROM daily_quotes WHERE close_price > 0
    UNION ALL SELECT isin, date, close_price, false FROM trade_implied_quotes WHERE close_price > 0
), valued AS (
    SELECT assets.*, quantity::DOUBLE * if(currency = 'rub', 1, rate) * CASE
               WHEN assets.isin IS NULL THEN 1 WHEN is_quoted OR currency = 'rub' THEN close_price END AS value
    FROM assets LEFT JOIN currency_rates USING (currency, date)
    ASOF LEFT JOIN prices ON prices.isin = assets.isin AND prices.date <= assets.date
)
SELECT account, date, coalesce(sum(value) FILTER (isin IS NULL), 0) AS cash,
       coalesce(sum(value) FILTER (isin IS NOT NULL AND currency = 'rub'), 0) AS rouble_securities,
       coalesce(sum(value) FILTER (isin IS NOT NULL AND currency <> 'rub'), 0) AS foreign_securities,
       cash + rouble_securities + foreign_securities AS net_worth,
       count(*) FILTER (value IS NULL AND quantity <> 0) AS unvalued
FROM valued
GROUP BY account, date
