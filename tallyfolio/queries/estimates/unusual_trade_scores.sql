-- uses: prepare_trades, daily_quotes
WITH measured AS (
    SELECT account, id, isin, dt, ln(nullif(abs(total_price), 0)::DOUBLE) AS size,
           CASE WHEN unit_price > 0 AND close_price > 0 THEN ln(unit_price / close_price::DOUBLE) END AS markup,
           count(*) OVER (PARTITION BY account, hour(dt) // 3) AS in_day_part
    FROM prepare_trades LEFT JOIN daily_quotes USING (isin, date)
), aspects AS (
    SELECT account, id, isin, dt,
           abs(size - avg(size) OVER own)
               / sqrt((count(size) OVER own * var_pop(size) OVER own + 5) / (count(size) OVER own + 5))
                   AS account_size_score,
           if(isin IS NULL, NULL, abs(size - avg(size) OVER market))
               / sqrt((count(size) OVER market * var_pop(size) OVER market + 5) / (count(size) OVER market + 5))
               AS security_size_score,
           abs(markup - avg(markup) OVER market) / sqrt(
               (count(markup) OVER market * var_pop(markup) OVER market + 5 * 0.0004) / (count(markup) OVER market + 5)
           ) AS price_score,
           sqrt(2 * ln(max(in_day_part) OVER (PARTITION BY account) / in_day_part)) AS timing_score
    FROM measured
    WINDOW own AS (PARTITION BY account ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
           market AS (PARTITION BY isin ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), listed AS (
    SELECT *, [account_size_score, security_size_score, price_score, timing_score] AS parts FROM aspects
)
SELECT * EXCLUDE (parts), sqrt(list_sum([part * part FOR part IN parts])) AS score,
       CASE WHEN list_max(parts) >= 3
            THEN ['account_size', 'security_size', 'price', 'timing'][list_position(parts, list_max(parts))] END
                AS main_reason
FROM listed
