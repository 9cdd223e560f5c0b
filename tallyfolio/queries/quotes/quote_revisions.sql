-- uses: daily_quotes, chart_quotes
WITH charted AS (
    SELECT isin, dt::DATE AS date, close_price
    FROM chart_quotes
    WHERE dt < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY isin, dt::DATE ORDER BY dt DESC, close_price DESC) = 1
)
SELECT isin, date,
       CASE WHEN kept.date IS NULL THEN 'added' WHEN charted.date IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       kept.close_price AS old_price, charted.close_price AS new_price
FROM daily_quotes AS kept FULL JOIN charted USING (isin, date)
WHERE isin IN (SELECT isin FROM daily_quotes INTERSECT SELECT isin FROM charted)
  AND (change <> 'repriced' OR old_price IS DISTINCT FROM new_price)
