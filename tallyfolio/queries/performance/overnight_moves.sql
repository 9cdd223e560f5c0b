-- uses: position_valuation
WITH held AS (
    SELECT account, isin, date, sum(quantity)::DECIMAL(19, 6) AS quantity, max(close_price) AS price,
           max(asset_type) AS asset_type
    FROM position_valuation
    WHERE close_price > 0
    GROUP BY account, isin, date
)
SELECT today.account, today.isin, today.date, today.asset_type, eve.quantity * eve.price AS opening_value,
       eve.quantity * (today.price - eve.price) AS gain
FROM held AS today JOIN held AS eve ON eve.account = today.account AND eve.isin = today.isin
    AND eve.date + 1 = today.date
