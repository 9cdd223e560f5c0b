-- uses: position_valuation
SELECT * FROM position_valuation QUALIFY date = max(date) OVER (PARTITION BY account)
