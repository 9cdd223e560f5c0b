-- uses: catalogue_entries
SELECT * EXCLUDE (kind, fund_id, fund_id_numeric) FROM catalogue_entries WHERE kind = 'stock'
