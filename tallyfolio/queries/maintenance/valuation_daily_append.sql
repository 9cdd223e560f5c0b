-- uses: position_valuation
SELECT * FROM position_valuation WHERE date >= DATE '2024-06-28'
