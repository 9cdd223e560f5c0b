-- uses: fetched_histories
WITH entries AS (
    SELECT account, fetched_at, unnest(entries::JSON[]) AS entry,
           generate_subscripts(entries::JSON[], 1)::INTEGER AS position
    FROM fetched_histories
)
SELECT *, try_strptime(left(entry ->> 'date', 19), '%Y-%m-%dT%H:%M:%S') AS dt
FROM entries
WHERE strftime(dt, '%Y-%m-%dT%H:%M:%S') = left(entry ->> 'date', 19)
  AND dt BETWEEN TIMESTAMP '2015-01-01' AND fetched_at
