SELECT isin, date, ratio,
       CASE WHEN isin IS NULL THEN 'no_isin'
            WHEN date IS NULL THEN 'no_date'
            WHEN ratio IS NULL THEN 'no_ratio'
            WHEN NOT isfinite(ratio) THEN 'ratio_not_finite'
            WHEN ratio <= 0 THEN 'ratio_not_positive' END AS problem
FROM stock_splits
