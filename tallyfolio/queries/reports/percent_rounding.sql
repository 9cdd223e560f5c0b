-- uses: latest_snapshot
WITH shares AS (
    SELECT account, asset_type, date, sum(buy_price)::DECIMAL(24, 6) AS invested,
           100 * invested::DOUBLE / nullif(sum(invested) OVER (PARTITION BY account), 0)::DOUBLE AS share
    FROM latest_snapshot
    GROUP BY account, asset_type, date
)
SELECT *, round_even(share * 100, 0) / 100 AS percent FROM shares
