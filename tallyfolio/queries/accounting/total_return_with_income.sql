-- uses: as_of_cutoff, position_valuation
WITH cash AS (
    SELECT account, isin,
           coalesce(sum(total_price) FILTER (operation_type IN ('buy', 'buy_card', 'sell')), 0)::DECIMAL(24, 6)
               AS trade_cash,
           coalesce(sum(total_price) FILTER (operation_type IN ('dividend', 'coupon')), 0)::DECIMAL(24, 6) AS income,
           coalesce(sum(total_price) FILTER (operation_type IN ('tax_dividend', 'tax_coupon')), 0)::DECIMAL(24, 6)
               AS taxes,
           coalesce(sum(commission), 0)::DECIMAL(24, 6) AS commissions
    FROM as_of_cutoff
    WHERE isin IS NOT NULL
    GROUP BY account, isin
), held AS (
    SELECT account, isin, sum(buy_price + profit_money) AS worth
    FROM position_valuation
    WHERE date = DATE '2024-06-30'
    GROUP BY account, isin
)
SELECT cash.*, if(held.isin IS NULL, 0, worth)::DECIMAL(24, 6) AS market_value,
       (trade_cash + income + taxes + commissions + market_value)::DECIMAL(24, 6) AS total_profit
FROM cash LEFT JOIN held USING (account, isin)
