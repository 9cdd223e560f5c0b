-- uses: overnight_moves
WITH securities AS (
    SELECT account, date_trunc('month', date)::DATE AS month, coalesce(asset_type, 'unknown') AS asset_type, isin,
           sum(gain) AS own_gain
    FROM overnight_moves
    GROUP BY 1, 2, 3, 4
)
SELECT account, month, asset_type, round(sum(own_gain), 6)::DECIMAL(24, 6) AS gain, count(*) AS securities,
       first(isin ORDER BY own_gain DESC, isin) AS best_isin
FROM securities
GROUP BY account, month, asset_type
