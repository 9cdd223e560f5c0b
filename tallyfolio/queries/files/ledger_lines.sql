-- uses: csv_lines
WITH lines AS (
    SELECT split_part(file, '/', 1) AS account, field, try_strptime(field['dt'], '%Y-%m-%d %H:%M:%S') AS moment
    FROM csv_lines
    WHERE folder = 'ledgers' AND regexp_full_match(file, '[^/]+/operations\.csv')
)
SELECT account, field, CASE WHEN moment::VARCHAR = field['dt'] THEN moment END AS dt FROM lines
