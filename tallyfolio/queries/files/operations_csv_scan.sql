-- uses: ledger_lines
SELECT account, count(dt) AS operations, min(dt) AS first_dt, max(dt) AS last_dt, count(*) - count(dt) AS rejected_lines
FROM ledger_lines
GROUP BY account
