-- uses: chart_points, resolve_instruments, eligible_venues, page_attributes
SELECT isin, kind, utc AS dt, close_price,
       CASE kind WHEN 'stock' THEN 'Акции' WHEN 'etf' THEN asset_type END AS asset_type,
       CASE kind WHEN 'etf' THEN geography END AS geography,
       CASE WHEN kind <> 'stock' THEN currency END AS currency
FROM chart_points JOIN resolve_instruments USING (isin) LEFT JOIN page_attributes USING (isin)
WHERE utc >= TIMESTAMP '2015-01-01' AND kind <> 'bond'
  AND (kind <> 'stock' OR isin IN (SELECT isin FROM eligible_venues WHERE kind = 'stock'))
