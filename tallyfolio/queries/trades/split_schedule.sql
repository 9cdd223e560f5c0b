-- uses: splits_table
WITH usable AS (FROM splits_table WHERE problem IS NULL)
SELECT isin, date,
       (SELECT max(date) + 1 FROM usable WHERE isin = own.isin AND date < own.date) AS valid_from,
       count(*) AS entries, product(ratio) AS ratio,
       (SELECT product(ratio) FROM usable WHERE isin = own.isin AND date >= own.date) AS factor
FROM usable AS own
GROUP BY isin, date
