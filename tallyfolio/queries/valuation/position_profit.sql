-- uses: position_valuation
SELECT account, date, figi, instrument_type, profit_money, profit_percent FROM position_valuation
