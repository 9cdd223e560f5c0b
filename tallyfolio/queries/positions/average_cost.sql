-- uses: daily_net_flows
SELECT * EXCLUDE (trades, net_count, balance_change), buy_price::DOUBLE / quantity::DOUBLE AS avg_price
FROM daily_net_flows
WHERE quantity > 0
