-- uses: present_holdings
SELECT isin, row_number() OVER (PARTITION BY isin ORDER BY quantity DESC, account)::INTEGER AS position, account,
       quantity,
       quantity::DOUBLE / (sum(quantity) OVER (PARTITION BY isin))::DOUBLE AS share
FROM present_holdings
QUALIFY position <= 10
