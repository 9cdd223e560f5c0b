-- uses: csv_lines
SELECT file[:-5] AS isin, try_strptime(field['dt'], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS dt,
       TRY_CAST(field['close_price'] AS DECIMAL(18, 6)) AS close_price, field['investemnt_object_type'] AS asset_type,
       field['geography'] AS geography, field['currency'] AS currency, dt::DATE AS date
FROM csv_lines
WHERE folder = 'quotes' AND file LIKE '%.csv' AND field['dt'] IN (dt::VARCHAR, dt::DATE::VARCHAR)
