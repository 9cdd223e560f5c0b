-- uses: present_holdings, price_returns
WITH held AS (
    SELECT account, isin, count(*) OVER (PARTITION BY isin) AS holders FROM present_holdings
), pairs AS (
    SELECT a.isin AS isin_1, b.isin AS isin_2, count(*) AS accounts,
           count(*) * (SELECT count(DISTINCT account) FROM held) / (a.holders * b.holders) AS lift
    FROM held AS a JOIN held AS b ON b.account = a.account AND a.isin < b.isin
    GROUP BY a.isin, b.isin, a.holders, b.holders
    HAVING accounts >= 3
), moves AS (
    SELECT isin_1, isin_2, a.price_return AS x, b.price_return AS y
    FROM pairs JOIN price_returns AS a ON a.isin = isin_1 JOIN price_returns AS b ON b.isin = isin_2 AND b.date = a.date
)
SELECT isin_1, isin_2, accounts, lift, count(x)::INTEGER AS days,
       CASE WHEN max(x) - min(x) >= 1e-12 AND max(y) - min(y) >= 1e-12 THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN moves USING (isin_1, isin_2)
GROUP BY isin_1, isin_2, accounts, lift
