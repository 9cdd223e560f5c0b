-- uses: current_operations, splits_table, currency_rates, daily_quotes
WITH foreign_trades AS (
    SELECT account, isin, currency, dt::DATE AS date, payment,
           if(operation_type = 'sell', -1, 1) * quantity_executed AS units
    FROM current_operations JOIN instruments USING (figi)
    WHERE status = 'done' AND operation_type IN ('buy', 'buy_card', 'sell') AND currency IN ('usd', 'eur')
      AND dt < TIMESTAMP '2024-07-01' AND isin IS NOT NULL
), holdings AS (
    SELECT account, isin, currency,
           sum(TRY_CAST(units * coalesce((
               SELECT product(ratio)
               FROM splits_table WHERE problem IS NULL AND isin = trade.isin AND date >= trade.date
           ), 1) AS DECIMAL(18, 6)))::DECIMAL(18, 6) AS quantity,
           coalesce(-sum(payment * rate), 0) AS invested_rub, count(*) - count(payment * rate) AS unconverted
    FROM foreign_trades AS trade LEFT JOIN currency_rates USING (currency, date)
    GROUP BY account, isin, currency
)
SELECT *, quantity::DOUBLE
          * (SELECT arg_max(close_price, date) FROM daily_quotes WHERE isin = holdings.isin AND close_price > 0)
          * (SELECT rate FROM currency_rates WHERE currency = holdings.currency AND date = DATE '2024-06-30')
              AS value_rub
FROM holdings
WHERE quantity > 0
