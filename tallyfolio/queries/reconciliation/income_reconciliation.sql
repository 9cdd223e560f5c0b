-- uses: as_of_cutoff, daily_positions
WITH payments AS (
    SELECT account, isin, dt::DATE AS date, coalesce(sum(total_price), 0)::DECIMAL(24, 6) AS paid
    FROM as_of_cutoff
    WHERE operation_type IN ('dividend', 'coupon') AND isin IS NOT NULL
    GROUP BY ALL
), eves AS (
    SELECT account, isin, date + 1 AS date, sum(quantity)::DECIMAL(18, 6) AS quantity FROM daily_positions GROUP BY ALL
), rates AS (
    SELECT isin, date, sum(paid)::DOUBLE / sum(quantity)::DOUBLE AS rate
    FROM (SELECT *, round(100 * ln(paid::DOUBLE / quantity::DOUBLE)) AS band
          FROM payments JOIN eves USING (account, isin, date) WHERE paid > 0)
    GROUP BY isin, date, band
    QUALIFY row_number() OVER (PARTITION BY isin, date ORDER BY count(*) DESC, band DESC) = 1
)
SELECT account, isin, date, quantity, paid, quantity::DOUBLE * rate AS expected,
       CASE WHEN paid IS NULL AND rate IS NOT NULL THEN 'unpaid'
            WHEN quantity IS NULL THEN 'not_held'
            WHEN abs(paid::DOUBLE - expected) > 0.01 * expected + 0.01 THEN 'amount' END AS problem
FROM payments FULL JOIN (FROM eves SEMI JOIN payments USING (isin, date)) USING (account, isin, date)
LEFT JOIN rates USING (isin, date)
WHERE problem IS NOT NULL
