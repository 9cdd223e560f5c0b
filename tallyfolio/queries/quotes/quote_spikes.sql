-- uses: daily_quotes
WITH around AS (
    SELECT isin, date, close_price, median(close_price::DECIMAL(24, 7)) OVER nearby AS middle,
           count(*) OVER nearby::INTEGER AS neighbours
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    WINDOW nearby AS (PARTITION BY isin ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT isin, date, close_price, middle::DOUBLE AS median_price, neighbours
FROM around
WHERE neighbours >= 4 AND (close_price > 2 * middle OR 2 * close_price::DECIMAL(24, 7) < middle)
