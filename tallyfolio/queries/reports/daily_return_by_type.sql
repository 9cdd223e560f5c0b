-- uses: position_valuation
WITH sums AS (
    SELECT account, date, asset_type, sum(buy_price)::DECIMAL(24, 6) AS invested,
           coalesce(sum(profit_money), 0)::DECIMAL(24, 6) AS profit_money
    FROM position_valuation
    WHERE asset_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * profit_money::DOUBLE / invested::DOUBLE AS profit FROM sums WHERE invested > 0
