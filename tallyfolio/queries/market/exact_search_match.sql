-- uses: matched_hits
SELECT isin, kind, fetched_at FROM matched_hits
