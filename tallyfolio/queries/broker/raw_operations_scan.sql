-- uses: history_entries
SELECT account, position, fetched_at, entry ->> 'id' AS id, entry ->> 'status' AS status,
       entry ->> 'operation_type' AS operation_type, entry ->> 'instrument_type' AS instrument_type,
       entry ->> 'figi' AS figi, entry ->> 'date' AS date, entry ->> 'currency' AS currency,
       entry ->> 'price' AS price, entry ->> 'payment' AS payment, entry ->> 'quantity' AS quantity,
       entry ->> 'quantity_executed' AS quantity_executed, entry ->> '$.commission.value' AS commission,
       entry ->> 'is_margin_call' AS is_margin_call
FROM history_entries
