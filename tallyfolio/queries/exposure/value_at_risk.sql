-- uses: market_values, price_returns
WITH outcomes AS (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM price_returns WHERE date >= DATE '2023-07-01')) AS date
    FROM market_values
), losses AS (
    SELECT account, sum(worth)::DOUBLE AS market_value, -sum(worth::DOUBLE * coalesce(price_return, 0)) AS loss,
           count(*) OVER (PARTITION BY account) AS scenarios
    FROM outcomes LEFT JOIN price_returns USING (isin, date)
    GROUP BY account, date
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY loss DESC) <= ceil(scenarios / 20)
)
SELECT account, market_value, scenarios::INTEGER AS scenarios, min(loss) AS var_95, avg(loss) AS expected_shortfall
FROM losses
GROUP BY account, market_value, scenarios
