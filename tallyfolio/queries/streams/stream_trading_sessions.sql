-- uses: typed_deliveries
WITH messages AS (
    SELECT DISTINCT account, id, figi, received_at
    FROM typed_deliveries WHERE operation_type IN ('buy', 'buy_card', 'sell')
), paused AS (
    SELECT *,
           received_at > lag(received_at) OVER (PARTITION BY account ORDER BY received_at) + INTERVAL 30 MINUTE AS pause
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY account ORDER BY received_at) AS session FROM paused
)
SELECT account, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS deliveries,
       count(DISTINCT id) AS orders, count(DISTINCT figi) AS figis
FROM numbered
GROUP BY account, session
