-- uses: broker_accounts, position_valuation
WITH totals AS (
    SELECT owner, isin, count(DISTINCT account) AS accounts, sum(quantity)::DECIMAL(18, 6) AS quantity,
           sum(buy_price)::DECIMAL(24, 6) AS invested, coalesce(sum(profit_money), 0)::DECIMAL(24, 6) AS profit_money
    FROM position_valuation JOIN (SELECT DISTINCT owner, account FROM broker_accounts) USING (account)
    WHERE date = DATE '2024-06-30'
    GROUP BY owner, isin
)
SELECT *, 100 * profit_money::DOUBLE / nullif(invested, 0)::DOUBLE AS profit FROM totals
