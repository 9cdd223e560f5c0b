-- uses: market_values
WITH weights AS (
    SELECT *, worth::DOUBLE / (sum(worth) OVER (PARTITION BY account))::DOUBLE AS weight,
           row_number() OVER (PARTITION BY account ORDER BY worth DESC, isin) AS place
    FROM market_values
)
SELECT account, count(*) AS securities, sum(worth)::DOUBLE AS market_value,
       1 / sum(weight * weight) AS effective_securities,
       arg_min(isin, place) AS top_isin, max(weight) AS top_weight, sum(weight) FILTER (place <= 5) AS top_five_weight
FROM weights
GROUP BY account
