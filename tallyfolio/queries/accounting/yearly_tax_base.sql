-- uses: realized_profit_fifo
WITH RECURSIVE years AS MATERIALIZED (
    SELECT account, year, count(*) AS sales, sum(realized_profit) AS realized_profit,
           row_number() OVER (PARTITION BY account ORDER BY year) AS place
    FROM (SELECT *, year(date)::INTEGER AS year FROM realized_profit_fifo)
    GROUP BY account, year
), returns(account, place, taxable_profit, loss_carried) AS (
    SELECT DISTINCT account, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM years
    UNION ALL
    SELECT years.account, years.place,
           greatest(realized_profit - loss_carried, 0), greatest(loss_carried - realized_profit, 0)
    FROM returns JOIN years ON years.account = returns.account AND years.place = returns.place + 1
)
SELECT * EXCLUDE (place) FROM years JOIN returns USING (account, place)
