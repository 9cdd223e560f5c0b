-- uses: search_hits, eligible_venues
SELECT hit.*,
       (SELECT count(*) FROM eligible_venues AS v WHERE v.isin = hit.isin AND v.kind = hit.kind)::INTEGER AS venues,
       exchange_name, venue_id, venue_id_numeric
FROM search_hits AS hit
LEFT JOIN eligible_venues AS venue ON venue.isin = hit.isin AND venue.kind = hit.kind AND position = 1
