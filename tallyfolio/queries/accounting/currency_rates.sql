-- uses: trade_filter
WITH traded AS (
    SELECT lower(ticker[:3]) AS currency, date AS rate_date, sum(abs(total_price))::DOUBLE / sum(count)::DOUBLE AS rate
    FROM trade_filter
    WHERE ticker IN ('USDRUB', 'EURRUB') AND date < DATE '2024-07-01' AND count > 0 AND total_price <> 0
    GROUP BY ALL
), calendar AS (
    SELECT currency, unnest(generate_series(min(rate_date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM traded
    GROUP BY currency
)
SELECT calendar.*, rate_date, rate
FROM calendar ASOF JOIN traded ON traded.currency = calendar.currency AND rate_date <= date
