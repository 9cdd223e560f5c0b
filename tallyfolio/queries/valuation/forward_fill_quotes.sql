-- uses: attach_quotes
SELECT * EXCLUDE (close_price, asset_type, geography, currency),
       arg_max(close_price, date) OVER so_far AS close_price, arg_max(asset_type, date) OVER so_far AS asset_type,
       arg_max(geography, date) OVER so_far AS geography, arg_max(currency, date) OVER so_far AS currency
FROM attach_quotes
WINDOW so_far AS (PARTITION BY account, isin ORDER BY date)
