-- uses: correlation_matrix
SELECT account, type_1, type_2, correlation, days,
       row_number() OVER (PARTITION BY account ORDER BY round(correlation, 6) DESC, type_1, type_2)::INTEGER AS position
FROM correlation_matrix
WHERE type_1 > type_2 AND correlation IS NOT NULL
