-- uses: typed_deliveries
SELECT account, id, received_at, date AS date_text, dt, dt::DATE AS date FROM typed_deliveries
