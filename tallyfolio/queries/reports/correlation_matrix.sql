-- uses: daily_return_by_type
WITH types AS (SELECT DISTINCT account, asset_type FROM daily_return_by_type)
SELECT a.account, a.asset_type AS type_1, types.asset_type AS type_2, count(b.profit)::INTEGER AS days,
       CASE WHEN max(b.profit) - min(b.profit) >= 1e-9
             AND max(a.profit) FILTER (b.profit IS NOT NULL) - min(a.profit) FILTER (b.profit IS NOT NULL) >= 1e-9
            THEN corr(a.profit, b.profit) END AS correlation
FROM daily_return_by_type AS a
JOIN types USING (account)
LEFT JOIN daily_return_by_type AS b ON b.account = a.account AND b.date = a.date AND b.asset_type = types.asset_type
GROUP BY 1, 2, 3
