-- uses: csv_lines
SELECT split_part(file, '/', 1) AS account, record_number::INTEGER AS position, field['currency'] AS currency,
       TRY_CAST(field['balance'] AS DECIMAL(24, 6)) AS balance
FROM csv_lines
WHERE folder = 'ledgers' AND regexp_full_match(file, '[^/]+/currencies\.csv')
