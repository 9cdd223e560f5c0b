-- uses: prepare_trades, daily_quotes
WITH days AS (
    SELECT isin, date, sum(abs(total_price))::DOUBLE / sum(abs(count))::DOUBLE AS price,
           max(CASE instrument_type WHEN 'stock' THEN 'Акции' WHEN 'bond' THEN 'Облигации' END) AS asset_type
    FROM prepare_trades ANTI JOIN (FROM daily_quotes WHERE close_price > 0) USING (isin)
    WHERE isin IS NOT NULL AND count <> 0 AND total_price <> 0
    GROUP BY isin, date
)
SELECT isin, date, TRY_CAST(price::VARCHAR AS DECIMAL(18, 6)) AS close_price, asset_type FROM days
