-- uses: matched_hits
SELECT isin, kind,
       hit ->> CASE kind WHEN 'stock' THEN 'url' WHEN 'etf' THEN 'class_link'
                         WHEN 'bond' THEN 'if_bond_link' ELSE 'funds_url' END AS link,
       'https://quotes.example/' || trim(link, '/') AS url
FROM matched_hits
WHERE link IS NOT NULL
