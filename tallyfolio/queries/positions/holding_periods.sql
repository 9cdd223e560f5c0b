-- uses: prepare_trades
WITH closings AS (
    SELECT account, isin, date, sum(coalesce(sum(count), 0)) OVER (PARTITION BY account, isin ORDER BY date) AS held
    FROM prepare_trades
    WHERE isin IS NOT NULL
    GROUP BY account, isin, date
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account, isin ORDER BY date)
              - row_number() OVER (PARTITION BY account, isin, sign(held) ORDER BY date) AS run
    FROM closings
), runs AS (
    SELECT account, isin, sign(held) AS direction, min(date) AS opened, max(abs(held)) AS peak,
           lead(min(date)) OVER (PARTITION BY account, isin ORDER BY min(date)) AS closed
    FROM numbered
    GROUP BY account, isin, direction, run
)
SELECT account, isin, opened, closed, if(direction > 0, 'long', 'short') AS side,
       (coalesce(closed, DATE '2024-07-01') - opened)::INTEGER AS days, peak::DECIMAL(18, 6) AS peak_quantity
FROM runs
WHERE direction <> 0
