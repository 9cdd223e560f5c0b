-- uses: chart_quotes
SELECT * EXCLUDE (kind) FROM chart_quotes WHERE kind = 'etf'
