-- uses: chart_quotes, quotes_directory_scan
SELECT *, 'stored' AS source FROM quotes
UNION ALL SELECT * EXCLUDE (date), 'file' FROM quotes_directory_scan
UNION ALL SELECT * EXCLUDE (kind), kind FROM chart_quotes
