-- uses: history_entries
SELECT account, position, entry ->> 'id' AS id, dt,
       lower(regexp_replace(entry ->> 'status', '([a-z])([A-Z])', '\1_\2', 'g')) AS status,
       lower(regexp_replace(entry ->> 'operation_type', '([a-z])([A-Z])', '\1_\2', 'g')) AS operation_type,
       lower(regexp_replace(entry ->> 'instrument_type', '([a-z])([A-Z])', '\1_\2', 'g')) AS instrument_type,
       entry ->> 'figi' AS figi,
       lower(regexp_replace(entry ->> 'currency', '([a-z])([A-Z])', '\1_\2', 'g')) AS currency,
       TRY_CAST(entry ->> 'price' AS DECIMAL(18, 6)) AS price,
       TRY_CAST(entry ->> 'payment' AS DECIMAL(24, 6)) AS payment,
       CASE WHEN TRY_CAST(entry ->> 'quantity' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(entry ->> 'quantity' AS BIGINT) END AS quantity,
       CASE WHEN TRY_CAST(entry ->> 'quantity_executed' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(entry ->> 'quantity_executed' AS BIGINT) END AS quantity_executed,
       TRY_CAST(entry ->> '$.commission.value' AS DECIMAL(24, 6)) AS commission,
       CASE entry ->> 'is_margin_call' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_margin_call
FROM history_entries
