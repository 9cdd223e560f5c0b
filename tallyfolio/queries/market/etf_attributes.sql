-- uses: catalogue_entries
SELECT * EXCLUDE (kind) FROM catalogue_entries WHERE kind = 'etf'
