-- Rows before and after cleaning, by reason of removal.
WITH bounds AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)) AS q
)
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)
                        AND amount >= (SELECT lower FROM bounds) AND amount <= (SELECT upper FROM bounds)) AS rows_after,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS missing_removed,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)
                        AND (amount < (SELECT lower FROM bounds) OR amount > (SELECT upper FROM bounds))) AS outlier_removed,
       (SELECT lower FROM bounds) AS lower,
       (SELECT upper FROM bounds) AS upper
FROM sale_records
