WITH timed AS (
    SELECT *, try_strptime(left(date, 19), '%Y-%m-%dT%H:%M:%S') AS moment FROM raw_operations
)
SELECT account, id, date,
       CASE WHEN strftime(moment, '%Y-%m-%dT%H:%M:%S') = left(date, 19) AND year(moment) >= 2015 THEN moment END AS dt,
       lower(regexp_replace(status, '([a-z])([A-Z])', '\1_\2', 'g')) AS status,
       lower(regexp_replace(operation_type, '([a-z])([A-Z])', '\1_\2', 'g')) AS operation_type,
       lower(regexp_replace(instrument_type, '([a-z])([A-Z])', '\1_\2', 'g')) AS instrument_type,
       figi,
       lower(regexp_replace(currency, '([a-z])([A-Z])', '\1_\2', 'g')) AS currency,
       price, payment, quantity_executed, commission.value AS commission, trades, received_at
FROM timed
