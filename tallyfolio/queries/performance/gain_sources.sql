-- uses: overnight_moves
WITH compared AS (
    SELECT account, date, gain::DOUBLE AS own_gain, opening_value::DOUBLE AS own_value,
           (sum(gain) OVER same_type)::DOUBLE / (sum(opening_value) OVER same_type)::DOUBLE AS type_return,
           (sum(gain) OVER same_day)::DOUBLE / (sum(opening_value) OVER same_day)::DOUBLE AS market_return
    FROM overnight_moves
    WINDOW same_day AS (PARTITION BY date), same_type AS (PARTITION BY date, coalesce(asset_type, 'unknown'))
)
SELECT account, date_trunc('month', date)::DATE AS month, fsum(own_gain) AS gain,
       fsum(own_value * market_return) AS market, fsum(own_value * (type_return - market_return)) AS allocation,
       fsum(own_gain - own_value * type_return) AS selection
FROM compared
GROUP BY ALL
