-- uses: trade_filter
SELECT account, id, isin, operation_type, if(operation_type = 'sell', -count, count) AS count FROM trade_filter
