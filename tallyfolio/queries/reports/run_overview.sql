-- uses: portfolio_return_curve, allocation_by_type, return_summary_by_type, correlation_pairs
-- uses: holdings_summary, purchase_markers
SELECT account, date AS last_date, invested, profit_money, profit,
       (SELECT count(*) FROM allocation_by_type WHERE account = curve.account) AS allocated_types,
       (SELECT count(*) FROM return_summary_by_type WHERE account = curve.account) AS summarized_types,
       (SELECT count(*) FROM correlation_pairs WHERE account = curve.account) AS pairs,
       (SELECT count(*) FROM holdings_summary WHERE account = curve.account) AS holdings,
       (SELECT count(*) FROM purchase_markers WHERE account = curve.account) AS markers,
       (SELECT ticker FROM holdings_summary WHERE account = curve.account AND position = 1) AS top_ticker
FROM (FROM portfolio_return_curve QUALIFY date = max(date) OVER (PARTITION BY account)) AS curve
