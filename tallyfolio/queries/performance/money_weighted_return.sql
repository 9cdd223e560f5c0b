-- uses: daily_net_flows, position_valuation
WITH RECURSIVE finals AS MATERIALIZED (
    SELECT account, sum(buy_price + coalesce(profit_money, 0)) AS worth
    FROM position_valuation
    WHERE date = DATE '2024-06-30'
    GROUP BY account
), flows AS MATERIALIZED (
    SELECT account, (DATE '2024-06-30' - date) / 365 AS years, sum(balance_change)::DOUBLE AS amount
    FROM daily_net_flows
    GROUP BY account, date
    UNION ALL SELECT account, 0, worth::DOUBLE FROM finals
), ends AS (
    SELECT account, sum(amount * pow(0.01, years)) AS at_low, sum(amount * pow(10, years)) AS at_high
    FROM flows
    GROUP BY account
), brackets(account, step, low, high, low_sign) AS (
    SELECT account, 0, 0.01::DOUBLE, 10::DOUBLE, sign(at_low)
    FROM ends
    WHERE sign(at_low) <> sign(at_high) AND abs(at_low) > 1e-6 AND abs(at_high) > 1e-6
    UNION ALL
    SELECT account, step + 1, if(same_side, (low + high) / 2, low), if(same_side, high, (low + high) / 2), low_sign
    FROM (
        SELECT account, step, low, high, low_sign,
               sign(sum(amount * pow((low + high) / 2, years))) = low_sign AS same_side
        FROM brackets JOIN flows USING (account)
        WHERE step < 60
        GROUP BY account, step, low, high, low_sign
    )
)
SELECT account, coalesce(worth, 0)::DECIMAL(24, 6) AS final_value, low AS annual_growth
FROM ends LEFT JOIN finals USING (account) LEFT JOIN (FROM brackets WHERE step = 60) USING (account)
