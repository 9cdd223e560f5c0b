WITH RECURSIVE links AS (
    SELECT a.figi, b.figi AS other FROM instruments AS a JOIN instruments AS b USING (isin)
    UNION SELECT a.figi, b.figi FROM instruments AS a JOIN instruments AS b USING (ticker)
), reached(figi, other) AS (
    SELECT figi, figi FROM instruments
    UNION SELECT reached.figi, links.other FROM reached JOIN links ON links.figi = reached.other
)
SELECT reached.figi, min(other) AS group_figi, count(*) AS figis, count(DISTINCT isin) AS isins,
       count(DISTINCT ticker) AS tickers
FROM reached JOIN instruments ON instruments.figi = reached.other
GROUP BY reached.figi
