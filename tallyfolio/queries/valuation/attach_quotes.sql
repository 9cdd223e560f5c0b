-- uses: daily_positions, daily_quotes
SELECT * FROM daily_positions LEFT JOIN daily_quotes USING (isin, date)
