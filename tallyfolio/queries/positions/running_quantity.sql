-- uses: daily_net_flows
SELECT account, date, isin, figi, ticker, instrument_type, quantity FROM daily_net_flows
