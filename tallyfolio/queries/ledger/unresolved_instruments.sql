-- uses: settled_ledger, resolve_instruments
SELECT isin, count(*) AS operations, count(DISTINCT account) AS accounts, count(DISTINCT figi) AS figis,
       isin IN (SELECT isin FROM searches) AS searched
FROM settled_ledger ANTI JOIN resolve_instruments USING (isin)
WHERE isin IS NOT NULL
GROUP BY isin
