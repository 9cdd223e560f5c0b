-- uses: daily_quotes
WITH prices AS (SELECT isin, date, close_price FROM daily_quotes WHERE close_price > 0)
SELECT today.*, previous.date AS previous_date, previous.close_price AS previous_price,
       today.close_price::DOUBLE / previous.close_price::DOUBLE - 1 AS price_return
FROM prices AS today ASOF JOIN prices AS previous ON previous.isin = today.isin AND previous.date < today.date
