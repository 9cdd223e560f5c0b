-- uses: daily_quotes
WITH known AS (
    SELECT isin, date, attribute, value,
           row_number() OVER (PARTITION BY isin, attribute ORDER BY date)
           - row_number() OVER (PARTITION BY isin, attribute, value ORDER BY date) AS stretch
    FROM daily_quotes UNPIVOT (value FOR attribute IN (asset_type, geography, currency))
), stretches AS (
    SELECT isin, attribute, value, min(date) AS valid_from FROM known GROUP BY isin, attribute, value, stretch
)
SELECT *, lead(valid_from) OVER in_order - 1 AS valid_to,
       coalesce(lower(trim(value, ' ')) = lower(trim(lag(value) OVER in_order, ' ')), false) AS respelled
FROM stretches
WINDOW in_order AS (PARTITION BY isin, attribute ORDER BY valid_from)
