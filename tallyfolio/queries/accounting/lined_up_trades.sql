-- uses: prepare_trades
-- Each trade's place among all units that the account bought, or sold, of the security.
SELECT account, id, isin, date, operation_type, abs(count) AS units,
       abs(total_price)::DOUBLE / units::DOUBLE AS unit_worth,
       sum(units) OVER (PARTITION BY account, isin, operation_type ORDER BY dt, id) AS last_unit
FROM prepare_trades
WHERE isin IS NOT NULL AND total_price IS NOT NULL AND count <> 0
