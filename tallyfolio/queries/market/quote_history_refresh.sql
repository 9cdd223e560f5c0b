-- uses: chart_quotes, settled_ledger
WITH fresh AS (
    SELECT * EXCLUDE (kind) FROM chart_quotes WHERE isin IN (SELECT isin FROM settled_ledger)
), store AS (
    SELECT *, true AS refreshed FROM fresh
    UNION ALL SELECT *, false FROM quotes ANTI JOIN fresh USING (isin)
)
SELECT isin, dt, close_price, nullif(asset_type, '') AS asset_type,
       nullif(geography, '') AS geography, nullif(currency, '') AS currency, refreshed
FROM store
