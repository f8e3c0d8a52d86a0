-- Exact IQR bounds of the amount per category label.
WITH cat AS (
    SELECT category, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM (SELECT coalesce(category, '미분류') AS category, amount FROM sale_records
          WHERE amount IS NOT NULL AND NOT isnan(amount)) AS v
    GROUP BY category
),
cat_bounds AS (
    SELECT category, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM cat
)
SELECT category, n, q1, q3, iqr, lower, upper FROM cat_bounds
