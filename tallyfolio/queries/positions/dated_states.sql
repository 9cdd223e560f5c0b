-- uses: daily_net_flows
-- Every calendar day of every traded security, with the states of the last day on which it was traded.
WITH calendar AS (
    SELECT account, isin, unnest(generate_series(min(date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM daily_net_flows
    GROUP BY account, isin
), last_traded AS (
    SELECT calendar.*, traded.date AS traded_on
    FROM calendar ASOF JOIN (SELECT DISTINCT account, isin, date FROM daily_net_flows) AS traded
    ON traded.account = calendar.account AND traded.isin = calendar.isin AND traded.date <= calendar.date
), states AS (
    SELECT * RENAME (date AS traded_on),
           row_number() OVER (PARTITION BY account, isin, date ORDER BY figi DESC, ticker DESC, instrument_type DESC)
               AS place
    FROM daily_net_flows
)
SELECT account, date, isin, figi, ticker, instrument_type, quantity, buy_price, traded_on
FROM last_traded JOIN states USING (account, isin, traded_on)
WHERE date = traded_on OR place = 1
