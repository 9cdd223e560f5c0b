-- uses: typed_deliveries
WITH latest AS (
    SELECT * FROM typed_deliveries QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY received_at DESC) = 1
), fills AS (
    SELECT account, id, coalesce(TRY_CAST(fill ->> 'quantity' AS BIGINT), 0) AS units,
           coalesce(TRY_CAST(fill ->> 'price' AS DECIMAL(24, 12)), 0) AS price
    FROM (SELECT account, id, unnest(try(json_extract(trades, '$[*]'))) AS fill FROM latest)
), totals AS (
    SELECT account, id, count(*)::INTEGER AS fills, sum(units)::BIGINT AS filled_quantity, sum(price * units) AS amount
    FROM fills
    GROUP BY account, id
)
SELECT account, id,
       CASE WHEN fills IS NULL THEN 'no_fills'
            WHEN quantity_executed IS DISTINCT FROM filled_quantity THEN 'quantity'
            WHEN payment IS NULL OR abs(abs(payment) - amount) > 0.01 THEN 'amount' END AS problem,
       fills, filled_quantity, amount::DECIMAL(24, 6) AS filled_amount, quantity_executed, payment
FROM latest LEFT JOIN totals USING (account, id)
WHERE status = 'done' AND operation_type IN ('buy', 'buy_card', 'sell') AND problem IS NOT NULL
