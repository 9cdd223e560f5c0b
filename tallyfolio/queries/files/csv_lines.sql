-- Every record of every CSV file, as a map from its file's header to its non-empty fields.
WITH files AS (
    SELECT 'quotes' AS folder, file_name AS file, content FROM quote_files
    UNION ALL SELECT 'ledgers', file_path, content FROM ledger_files
), records AS (
    SELECT folder, file, unnest(found) AS record, generate_subscripts(found, 1) - 1 AS record_number
    FROM (SELECT folder, file, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS found FROM files)
), cells AS (
    SELECT folder, file, record_number, unnest(found) AS raw, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1) AS found FROM records)
), fields AS (
    SELECT *, nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS text FROM cells
)
SELECT folder, file, line.record_number, map(list(header.text), list(line.text)) AS field
FROM fields AS line JOIN fields AS header USING (folder, file, place)
WHERE header.record_number = 0 AND line.record_number > 0 AND header.text IS NOT NULL
GROUP BY ALL
