-- uses: position_valuation, latest_snapshot
SELECT * FROM position_valuation SEMI JOIN latest_snapshot USING (account, ticker)
