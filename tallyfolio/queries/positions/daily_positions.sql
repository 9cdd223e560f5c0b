-- uses: dated_states
SELECT * EXCLUDE (traded_on), buy_price::DOUBLE / quantity::DOUBLE AS avg_price FROM dated_states WHERE quantity > 0
