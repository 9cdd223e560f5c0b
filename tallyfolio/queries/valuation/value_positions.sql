-- uses: position_valuation
SELECT * FROM position_valuation
