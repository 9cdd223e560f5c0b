-- uses: daily_return_by_type
SELECT account, date,
       max(profit) FILTER (asset_type = 'Акции') AS equities,
       max(profit) FILTER (asset_type = 'Облигации') AS bonds,
       max(profit) FILTER (asset_type = 'Золото') AS gold,
       max(profit) FILTER (asset_type = 'Денежный рынок') AS money_market,
       max(profit) FILTER (asset_type = 'Смешанный') AS mixed,
       count(*) FILTER (
           asset_type NOT IN ('Акции', 'Облигации', 'Золото', 'Денежный рынок', 'Смешанный')
       )::INTEGER AS other_types
FROM daily_return_by_type
GROUP BY account, date
