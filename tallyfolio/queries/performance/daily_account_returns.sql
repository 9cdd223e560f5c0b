-- uses: overnight_moves
SELECT account, date, count(*) AS securities, sum(move.opening_value)::DOUBLE AS opening_value,
       sum(move.gain)::DOUBLE AS gain, sum(move.gain)::DOUBLE / sum(move.opening_value)::DOUBLE AS daily_return
FROM overnight_moves AS move
GROUP BY account, date
