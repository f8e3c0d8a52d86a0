-- Gaussian kernel density of cleaned amounts on 200 even grid points.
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
st AS (SELECT count(*) AS n, stddev_samp(amount) AS s, min(amount) AS lo, max(amount) AS hi FROM cleaned),
grid AS (SELECT CAST(k AS INTEGER) AS point, (SELECT lo FROM st) + k * ((SELECT hi FROM st) - (SELECT lo FROM st)) / 199 AS x FROM range(200) AS g(k)),
h AS (SELECT s * pow(n, -0.2) AS h, n FROM st),
w AS (SELECT amount AS a, count(*) AS w FROM cleaned GROUP BY amount)
SELECT g.point, g.x,
       sum(w.w * exp(-0.5 * ((g.x - w.a) / (SELECT h FROM h)) * ((g.x - w.a) / (SELECT h FROM h))))
         / ((SELECT n FROM h) * (SELECT h FROM h) * sqrt(2 * pi())) AS density
FROM grid AS g CROSS JOIN w
GROUP BY g.point, g.x
