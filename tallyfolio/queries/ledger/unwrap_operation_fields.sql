-- uses: typed_deliveries
SELECT account, id, received_at, status, operation_type, instrument_type, currency, commission FROM typed_deliveries
