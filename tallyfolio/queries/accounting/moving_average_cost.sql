-- uses: prepare_trades
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT account, id, isin, dt, count, total_price, row_number() OVER in_order AS step,
           sum(count) OVER in_order AS held
    FROM prepare_trades
    WHERE isin IS NOT NULL AND total_price IS NOT NULL AND count <> 0
    WINDOW in_order AS (PARTITION BY account, isin ORDER BY dt, id)
), costs(account, isin, step, cost_basis) AS (
    SELECT DISTINCT account, isin, 0::BIGINT, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT trade.account, trade.isin, trade.step,
           CASE WHEN held <= 0 THEN 0
                WHEN count > 0 THEN cost_basis + abs(total_price)::DOUBLE * least(count, held)::DOUBLE / count::DOUBLE
                ELSE cost_basis * held::DOUBLE / (held - count)::DOUBLE END
    FROM costs JOIN numbered AS trade
    ON trade.account = costs.account AND trade.isin = costs.isin AND trade.step = costs.step + 1
)
SELECT account, id, isin, dt, held::DECIMAL(18, 6) AS quantity, cost_basis,
       CASE WHEN held > 0 THEN cost_basis / held::DOUBLE END AS avg_cost
FROM numbered JOIN costs USING (account, isin, step)
