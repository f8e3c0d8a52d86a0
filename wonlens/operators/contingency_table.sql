-- Observed and expected counts on the full region x category grid.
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
n AS (SELECT count(*) AS n FROM cleaned),
rows_ AS (SELECT region, count(*) AS rt FROM cleaned GROUP BY region),
cols_ AS (SELECT category, count(*) AS ct FROM cleaned GROUP BY category),
cells AS (SELECT region, category, count(*) AS observed FROM cleaned GROUP BY region, category)
SELECT r.region, c.category, CAST(coalesce(x.observed, 0) AS BIGINT) AS observed,
       CAST(r.rt AS DOUBLE) * c.ct / (SELECT n FROM n) AS expected
FROM rows_ AS r CROSS JOIN cols_ AS c
LEFT JOIN cells AS x ON x.region = r.region AND x.category = c.category
