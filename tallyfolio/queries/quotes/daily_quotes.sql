SELECT isin, dt::DATE AS date, close_price, asset_type, geography, currency
FROM quotes
WHERE dt < TIMESTAMP '2024-07-01'
QUALIFY row_number() OVER (
    PARTITION BY isin, dt::DATE ORDER BY dt DESC, close_price DESC, asset_type DESC, geography DESC, currency DESC
) = 1
