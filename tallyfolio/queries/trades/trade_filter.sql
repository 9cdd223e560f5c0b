-- uses: settled_ledger
SELECT * REPLACE (replace(operation_type, 'buy_card', 'buy') AS operation_type), dt::DATE AS date
FROM settled_ledger
WHERE settled_ledger.operation_type IN ('buy', 'buy_card', 'sell')
