-- uses: attach_quotes
WITH aged AS (
    SELECT account, date, buy_price, count(asset_type) OVER so_far = 0 AS is_untyped,
           date - max(date) FILTER (close_price IS NOT NULL) OVER so_far AS age
    FROM attach_quotes
    WINDOW so_far AS (PARTITION BY account, isin ORDER BY date)
)
SELECT date,
       CASE WHEN age = 0 THEN 'fresh' WHEN age <= 5 THEN 'carried' WHEN age > 5 THEN 'stale' ELSE 'unpriced' END
           AS price_state,
       count(*) AS positions, count(*) FILTER (is_untyped) AS untyped, count(DISTINCT account) AS accounts,
       sum(buy_price)::DECIMAL(24, 6) AS invested
FROM aged
GROUP BY date, price_state
