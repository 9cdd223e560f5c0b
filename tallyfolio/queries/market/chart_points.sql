WITH answers AS (
    SELECT isin, try(json_extract(body, '$[0].data')) AS points
    FROM charts
    WHERE json_type(points) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT isin, TRY_CAST(floor(TRY_CAST(point ->> 0 AS DOUBLE)) AS BIGINT) AS epoch_ms,
       try(make_timestamp(floor(epoch_ms / 1000)::BIGINT * 1000000)) AS utc,
       TRY_CAST(point ->> 1 AS DECIMAL(18, 6)) AS close_price
FROM (SELECT isin, unnest(points::JSON[]) AS point FROM answers)
WHERE year(utc) <= 9999
