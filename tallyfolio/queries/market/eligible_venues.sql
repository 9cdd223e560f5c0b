-- uses: matched_hits
SELECT isin, kind, row_number() OVER (PARTITION BY isin, kind ORDER BY place)::INTEGER AS position,
       venue ->> 'name' AS exchange_name, venue ->> 'id' AS venue_id, venue ->> '$."id.numeric"' AS venue_id_numeric
FROM matched_hits, unnest(json_extract(hit, '$.trading_grounds[*]')) WITH ORDINALITY AS listed(venue, place)
WHERE kind IN ('stock', 'etf') AND lower(venue ->> 'name') IN ('московская биржа', 'санкт-петербургская биржа')
