SELECT isin, dt::DATE AS date, dt, close_price, asset_type, geography, currency,
       count(*) OVER (PARTITION BY isin, dt::DATE) AS received
FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY isin, dt::DATE ORDER BY dt DESC, close_price DESC, asset_type DESC, geography DESC, currency DESC
) = 1
