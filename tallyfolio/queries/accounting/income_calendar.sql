-- uses: current_operations, splits_table, currency_rates
WITH trades AS (
    SELECT account, isin, dt::DATE AS day,
           TRY_CAST(if(operation_type = 'sell', -1, 1) * quantity_executed * coalesce((
               SELECT product(ratio)
               FROM splits_table WHERE problem IS NULL AND isin = instruments.isin AND date >= dt::DATE
           ), 1) AS DECIMAL(18, 6)) AS change
    FROM current_operations JOIN instruments USING (figi)
    WHERE status = 'done' AND operation_type IN ('buy', 'buy_card', 'sell') AND currency IN ('rub', 'usd', 'eur')
      AND dt < TIMESTAMP '2024-07-01'
), notices AS (
    FROM income_announcements
    WHERE announced_at < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY isin, record_date ORDER BY announced_at DESC, announcement_id DESC) = 1
), held AS (
    SELECT account, isin, record_date, pay_date, income_type, lower(currency) AS currency, amount_per_unit,
           sum(change) AS holding
    FROM notices JOIN trades USING (isin)
    WHERE amount_per_unit > 0 AND pay_date >= DATE '2024-07-01' AND day <= record_date
    GROUP BY ALL
), earning AS (
    SELECT *, holding::DOUBLE / coalesce((
               SELECT product(ratio)
               FROM splits_table WHERE problem IS NULL AND isin = held.isin AND date >= record_date
           ), 1) AS units
    FROM held
    WHERE holding > 0
)
SELECT account, isin, record_date, pay_date, income_type, earning.currency, units,
       units * amount_per_unit::DOUBLE AS amount, amount * if(earning.currency = 'rub', 1, rate) AS amount_rub
FROM earning LEFT JOIN currency_rates ON currency_rates.currency = earning.currency AND date = DATE '2024-06-30'
