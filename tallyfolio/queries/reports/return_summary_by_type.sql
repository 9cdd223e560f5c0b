-- uses: daily_return_by_type
SELECT account, asset_type, round_even(min(profit) * 100, 0) / 100 AS min_profit,
       round_even(max(profit) * 100, 0) / 100 AS max_profit,
       round_even(arg_max(profit, date) * 100, 0) / 100 AS last_profit, (max(date) - min(date))::INTEGER AS days_period
FROM daily_return_by_type
GROUP BY account, asset_type
