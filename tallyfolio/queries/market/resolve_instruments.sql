-- uses: search_hits
SELECT isin, kind, site_id, name, url, count(*) OVER (PARTITION BY isin)::INTEGER AS matches
FROM search_hits
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY list_position(['etf', 'stock', 'bond', 'fund'], kind)) = 1
