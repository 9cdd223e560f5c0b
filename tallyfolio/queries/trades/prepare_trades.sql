-- uses: adjusted_trades
SELECT account, id, dt, date, operation_type, instrument_type, figi, ticker, isin,
       if(operation_type = 'sell', -new_count, new_count) AS count, new_price AS unit_price,
       total_price, commission, factor
FROM adjusted_trades
WHERE date < DATE '2024-07-01'
