-- Cleaning audit against each category's own bounds.
WITH cat AS (
    SELECT category, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM (SELECT coalesce(category, '미분류') AS category, amount FROM sale_records
          WHERE amount IS NOT NULL AND NOT isnan(amount)) AS v
    GROUP BY category
),
cat_bounds AS (
    SELECT category, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM cat
)
SELECT s.category, count(*) AS rows_before,
       count(*) FILTER (WHERE s.valid AND s.amount >= b.lower AND s.amount <= b.upper) AS rows_after,
       count(*) FILTER (WHERE NOT s.valid) AS missing_removed,
       count(*) FILTER (WHERE s.valid AND (s.amount < b.lower OR s.amount > b.upper)) AS outlier_removed
FROM (SELECT coalesce(category, '미분류') AS category, amount,
             coalesce(amount IS NOT NULL AND NOT isnan(amount), false) AS valid FROM sale_records) AS s
LEFT JOIN cat_bounds AS b ON b.category = s.category
GROUP BY s.category
