-- uses: present_holdings
-- Every qualifying pair. The query finds them all as long as no security has a crowd of holders.
WITH held AS (
    SELECT account, isin, count(*) OVER (PARTITION BY account) AS size FROM present_holdings QUALIFY size >= 4
)
SELECT a.account AS account_1, b.account AS account_2, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM held AS a JOIN held AS b ON b.isin = a.isin AND a.account < b.account
GROUP BY a.account, b.account, a.size, b.size
HAVING 10 * shared >= 7 * (a.size + b.size - shared)
