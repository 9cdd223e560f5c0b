-- uses: typed_deliveries
WITH states AS (
    SELECT account, id, dt, received_at,
           to_json((dt, status, operation_type, instrument_type, figi, currency, price::VARCHAR, payment::VARCHAR,
                    quantity_executed, commission::VARCHAR))::VARCHAR AS state
    FROM typed_deliveries
), settled AS (
    SELECT account, id, any_value(dt) AS dt, min(received_at) AS final_since
    FROM states AS this
    WHERE NOT EXISTS (FROM states AS later WHERE later.account = this.account AND later.id = this.id
                      AND later.received_at > this.received_at AND later.state != this.state)
    GROUP BY account, id
), arrivals AS (
    SELECT account, id, min(received_at) AS first_at, max(received_at) AS last_at FROM states GROUP BY account, id
), delays AS (
    SELECT date_trunc('month', dt)::DATE AS month, greatest(final_since::DATE - dt::DATE, 0)::INTEGER AS delay_days,
           last_at > first_at AS was_redelivered, final_since > first_at AS was_changed
    FROM settled JOIN arrivals USING (account, id)
    WHERE dt IS NOT NULL
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY month ORDER BY delay_days) AS share FROM delays
)
SELECT month, delay_days, count(*) AS operations, count(*) FILTER (was_redelivered) AS redelivered,
       count(*) FILTER (was_changed) AS changed, 100 * max(share) AS percent_final
FROM ranked
GROUP BY month, delay_days
