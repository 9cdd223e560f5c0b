-- uses: position_valuation
WITH sums AS (
    SELECT account, date, sum(buy_price)::DECIMAL(24, 6) AS invested,
           coalesce(sum(profit_money), 0)::DECIMAL(24, 6) AS profit_money
    FROM position_valuation
    GROUP BY ALL
)
SELECT *, 100 * profit_money::DOUBLE / nullif(invested, 0)::DOUBLE AS profit FROM sums
