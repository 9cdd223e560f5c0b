-- uses: daily_net_flows
SELECT account, date, isin, figi, ticker, instrument_type, buy_price FROM daily_net_flows
