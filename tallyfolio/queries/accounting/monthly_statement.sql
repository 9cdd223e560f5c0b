-- uses: current_operations, portfolio_return_curve
WITH moves AS (
    SELECT account, date_trunc('month', dt)::DATE AS month, id, operation_type AS kind, payment
    FROM current_operations
    WHERE status = 'done' AND currency = 'rub' AND dt < TIMESTAMP '2024-07-01'
), month_ends AS (
    SELECT account, date_trunc('month', date)::DATE AS month, invested, profit_money
    FROM portfolio_return_curve
    WHERE date = last_day(date)
)
SELECT account, month, count(id) AS operations,
       coalesce(sum(payment) FILTER (kind = 'pay_in'), 0)::DECIMAL(24, 6) AS deposits,
       coalesce(sum(payment) FILTER (kind = 'pay_out'), 0)::DECIMAL(24, 6) AS withdrawals,
       coalesce(sum(payment) FILTER (kind IN ('buy', 'buy_card')), 0)::DECIMAL(24, 6) AS bought,
       coalesce(sum(payment) FILTER (kind = 'sell'), 0)::DECIMAL(24, 6) AS sold,
       coalesce(sum(payment) FILTER (kind IN ('dividend', 'coupon')), 0)::DECIMAL(24, 6) AS income,
       (coalesce(sum(payment), 0) - deposits - withdrawals - bought - sold - income)::DECIMAL(24, 6) AS other,
       max(invested) AS closing_invested, max(profit_money) AS closing_profit
FROM moves FULL JOIN month_ends USING (account, month)
GROUP BY account, month
