-- uses: held_purchases
SELECT account, date, coalesce(-sum(total_price), 0)::DECIMAL(24, 6) AS purchases FROM held_purchases GROUP BY ALL
