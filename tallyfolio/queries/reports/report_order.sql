-- uses: holdings_summary, correlation_pairs
SELECT account, 'holdings' AS report, position, ticker AS subject, buy_price::DOUBLE AS figure FROM holdings_summary
UNION ALL
SELECT account, 'correlations', position, type_1 || ' / ' || type_2, correlation FROM correlation_pairs
