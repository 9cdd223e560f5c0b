-- uses: search_hits
SELECT isin, site_id, name, url FROM search_hits WHERE kind = 'bond'
