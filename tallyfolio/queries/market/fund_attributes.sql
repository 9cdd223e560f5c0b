-- uses: search_hits
SELECT * EXCLUDE (kind) FROM search_hits WHERE kind = 'fund'
