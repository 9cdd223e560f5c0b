-- uses: prepare_trades, daily_quotes
WITH markups AS (
    SELECT isin, date, avg(ln(unit_price / close_price::DOUBLE)) AS markup,
           row_number() OVER (PARTITION BY isin ORDER BY date) AS place
    FROM prepare_trades JOIN daily_quotes USING (isin, date)
    WHERE unit_price > 0 AND isfinite(unit_price) AND close_price > 0
    GROUP BY isin, date
), levels AS (
    SELECT own.*,
           list_median([coalesce(earlier.markup, later.markup, 0), own.markup, coalesce(later.markup, 0)]) AS level
    FROM markups AS own
    LEFT JOIN markups AS earlier ON earlier.isin = own.isin AND earlier.place = own.place - 1
    LEFT JOIN markups AS later ON later.isin = own.isin AND later.place = own.place + 1
)
SELECT own.isin, own.date, exp(own.level - coalesce(later.level, 0)) AS ratio, later.date AS next_traded
FROM levels AS own LEFT JOIN levels AS later ON later.isin = own.isin AND later.place = own.place + 1
WHERE ratio NOT BETWEEN 1 / 1.4 AND 1.4
