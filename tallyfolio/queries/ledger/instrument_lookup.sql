-- uses: current_operations
SELECT account, id, figi, ticker, isin FROM current_operations LEFT JOIN instruments USING (figi)
