-- uses: chart_points
-- Moscow has been three hours ahead of UTC since before 2015.
SELECT isin, epoch_ms, utc + INTERVAL 3 HOUR AS dt, close_price FROM chart_points WHERE dt >= TIMESTAMP '2015-01-01'
