WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row, place, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT row, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT inside) AS covered_words
    FROM (SELECT row, unnest(range(place, place + 5)) AS inside FROM repeated)
    GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words,
           len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
           length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits
    FROM texts LEFT JOIN covered USING (row)
), judged AS (
    SELECT *,
           (n_words < 10)::BIGINT
           + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words AND n_symbols > 2)::BIGINT
           + 8 * (100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 1)::BIGINT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::BIGINT
           + 32 * (100 * n_letter_words < 60 * n_words)::BIGINT
           + 64 * (100 * n_capitals > 50 * n_letters)::BIGINT
           + 128 * (100 * n_digits > 50 * word_chars)::BIGINT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rules % 4 > 0 AS base_failed,
       failed_rules = 0 AS kept, failed_rules, 3 AS policy_version
FROM judged
