-- uses: quotes_directory_scan
SELECT isin, date, close_price, asset_type, geography, currency
FROM quotes_directory_scan
WHERE date < DATE '2024-07-01'
QUALIFY row_number() OVER (
    PARTITION BY isin, date ORDER BY dt DESC, close_price DESC, asset_type DESC, geography DESC, currency DESC
) = 1
