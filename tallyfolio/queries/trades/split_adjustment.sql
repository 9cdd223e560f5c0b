-- uses: adjusted_trades
SELECT account, id, isin, date, count AS booked_count, unit_price AS booked_price, factor,
       new_count AS count, new_price AS unit_price
FROM adjusted_trades
