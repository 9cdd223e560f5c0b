-- uses: typed_deliveries
SELECT * EXCLUDE (date, trades), min(received_at) OVER (PARTITION BY account, id) AS first_received_at
FROM typed_deliveries
QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY received_at DESC) = 1
