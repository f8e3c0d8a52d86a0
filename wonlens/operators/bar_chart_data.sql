-- Totals and counts on the full region x category grid, zero for empty pairs.
WITH bounds AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)) AS q
),
cleaned AS (
    SELECT order_id, order_date, coalesce(region, '미상') AS region, coalesce(category, '미분류') AS category,
           product_name, quantity, unit_price, payment_method, customer_age, customer_gender, amount
    FROM sale_records
    WHERE amount IS NOT NULL AND NOT isnan(amount)
      AND amount >= (SELECT lower FROM bounds) AND amount <= (SELECT upper FROM bounds)
),
groups AS (
    SELECT region, category, sum(amount) AS total, sum(amount) / count(*) AS mean, count(*) AS count
    FROM cleaned GROUP BY region, category
)
SELECT r.region, c.category, coalesce(g.total, 0.0) AS total, CAST(coalesce(g.count, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT region FROM cleaned) AS r
CROSS JOIN (SELECT DISTINCT category FROM cleaned) AS c
LEFT JOIN groups AS g ON g.region = r.region AND g.category = c.category
