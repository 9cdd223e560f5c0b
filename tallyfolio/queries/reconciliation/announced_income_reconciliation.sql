-- uses: current_operations, splits_table
WITH booked AS (
    FROM current_operations JOIN instruments USING (figi)
    WHERE status = 'done' AND dt < TIMESTAMP '2024-07-01' AND isin IS NOT NULL AND currency IS NOT NULL
), notices AS (
    SELECT isin, record_date, pay_date, lower(currency) AS currency, amount_per_unit::DOUBLE / coalesce((
               SELECT product(ratio) FROM splits_table WHERE problem IS NULL AND isin = last.isin AND date >= record_date
           ), 1) AS rate
    FROM (
        FROM income_announcements
        QUALIFY row_number() OVER (PARTITION BY isin, record_date ORDER BY announced_at DESC, announcement_id DESC) = 1
    ) AS last
    WHERE amount_per_unit > 0 AND pay_date < DATE '2024-07-01' AND record_date IS NOT NULL AND currency IS NOT NULL
), changes AS (
    SELECT account, isin, dt, TRY_CAST(if(operation_type = 'sell', -1, 1) * quantity_executed * coalesce((
               SELECT product(ratio) FROM splits_table WHERE problem IS NULL AND isin = booked.isin AND date >= dt::DATE
           ), 1) AS DECIMAL(18, 6)) AS change
    FROM booked
    WHERE operation_type IN ('buy', 'buy_card', 'sell') AND currency IN ('rub', 'usd', 'eur')
), earned AS (
    SELECT account, isin, currency, pay_date, sum(units * rate) AS expected
    FROM (
        SELECT account, notices.*, sum(change) AS units
        FROM notices JOIN changes USING (isin) WHERE dt::DATE <= record_date GROUP BY ALL
    )
    WHERE units > 0
    GROUP BY ALL
), payments AS (
    SELECT account, isin, currency, dt::DATE AS pay_date, coalesce(sum(payment), 0)::DECIMAL(24, 6) AS paid
    FROM booked WHERE operation_type IN ('dividend', 'coupon') GROUP BY ALL
)
SELECT * EXCLUDE (announced),
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN announced IS NULL THEN 'unannounced'
            WHEN expected IS NULL THEN 'not_held' WHEN round(abs(paid - expected), 6) > 0.01 THEN 'amount' END AS problem
FROM (FROM payments FULL JOIN earned USING (account, isin, currency, pay_date))
LEFT JOIN (SELECT DISTINCT isin, currency, pay_date, true AS announced FROM notices) USING (isin, currency, pay_date)
WHERE problem IS NOT NULL
