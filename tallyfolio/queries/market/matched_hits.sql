WITH answers AS (
    SELECT isin, kind, fetched_at, TRY_CAST(body AS JSON) AS answer
    FROM searches
    WHERE kind IN ('etf', 'stock', 'bond', 'fund')
      AND try(json_type(body, '$.total')) IN ('BIGINT', 'UBIGINT')
      AND try(json_type(body, '$.currentResults')) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY isin, kind ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT isin, kind, fetched_at, json_extract(answer, '$.currentResults[0]') AS hit
FROM answers
WHERE (answer ->> 'total') = '1' AND json_type(hit) = 'OBJECT'
