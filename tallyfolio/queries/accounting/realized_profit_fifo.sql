-- uses: lined_up_trades
WITH matches AS (
    SELECT sale.*, lot.unit_worth AS unit_cost,
           CASE WHEN lot.id IS NULL THEN 0 ELSE least(sale.last_unit, lot.last_unit)
                - greatest(sale.last_unit - sale.units, lot.last_unit - lot.units) END AS overlap
    FROM lined_up_trades AS sale LEFT JOIN lined_up_trades AS lot
    ON lot.account = sale.account AND lot.isin = sale.isin AND lot.operation_type = 'buy'
       AND lot.last_unit > sale.last_unit - sale.units AND lot.last_unit - lot.units < sale.last_unit
    WHERE sale.operation_type = 'sell'
)
SELECT account, id, isin, date, sum(overlap)::DECIMAL(18, 6) AS matched,
       (units - sum(overlap))::DECIMAL(18, 6) AS unmatched,
       sum(overlap * unit_worth) AS proceeds, coalesce(sum(overlap * unit_cost), 0) AS cost,
       proceeds - cost AS realized_profit
FROM matches
GROUP BY account, id, isin, date, units
