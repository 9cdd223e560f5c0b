-- uses: calendar_spine, prepare_trades, daily_positions
SELECT account, date, coalesce(trades, 0) AS trades, coalesce(positions, 0) AS positions
FROM calendar_spine
LEFT JOIN (SELECT account, date, count(*) AS trades FROM prepare_trades GROUP BY ALL) USING (account, date)
LEFT JOIN (SELECT account, date, count(*) AS positions FROM daily_positions GROUP BY ALL) USING (account, date)
