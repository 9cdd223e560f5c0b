-- uses: prepare_trades, daily_positions
SELECT * FROM prepare_trades SEMI JOIN daily_positions USING (account, isin) WHERE operation_type = 'buy'
