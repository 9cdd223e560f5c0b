SELECT isin, dt, close_price, nullif(asset_type, '') AS asset_type,
       nullif(geography, '') AS geography, nullif(currency, '') AS currency
FROM quotes
