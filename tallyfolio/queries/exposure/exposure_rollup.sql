-- uses: position_valuation
WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS level FROM position_valuation WHERE date = DATE '2024-06-30'
)
SELECT level, if(level >= 1, coalesce(asset_type, 'unknown'), 'all') AS asset_type,
       if(level >= 2, coalesce(geography, 'unknown'), 'all') AS geography,
       if(level >= 3, coalesce(currency, 'unknown'), 'all') AS currency,
       count(DISTINCT account) AS accounts, count(DISTINCT isin) AS securities,
       sum(buy_price)::DECIMAL(24, 6) AS invested,
       coalesce(sum(profit_money), 0)::DECIMAL(24, 6) AS profit_money,
       100 * invested::DOUBLE / nullif(sum(invested) OVER (PARTITION BY level), 0)::DOUBLE AS percent
FROM levels
GROUP BY 1, 2, 3, 4
