-- uses: matched_hits, instrument_links
SELECT isin, kind,
       hit ->> if(kind = 'fund', 'fc_id', 'id') AS site_id,
       CASE WHEN kind = 'fund' THEN hit ->> '$."fc_id.numeric"'
            WHEN kind <> 'bond' THEN hit ->> '$."id.numeric"' END AS site_id_numeric,
       CASE WHEN kind IN ('etf', 'fund') THEN hit ->> 'fund_id' END AS fund_id,
       CASE WHEN kind IN ('etf', 'fund') THEN hit ->> '$."fund_id.numeric"' END AS fund_id_numeric,
       hit ->> CASE kind WHEN 'bond' THEN 'document' WHEN 'fund' THEN 'fund_name' ELSE 'name' END AS name,
       url
FROM matched_hits LEFT JOIN instrument_links USING (isin, kind)
