-- Pearson correlation of every ordered pair of numeric columns of the cleaned rows.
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
)
SELECT 'quantity' AS column_a, 'quantity' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 THEN 1.0 END AS correlation
FROM cleaned WHERE quantity IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'unit_price' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 THEN corr(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) END AS correlation
FROM cleaned WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'customer_age' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 THEN corr(CAST(quantity AS DOUBLE), CAST(customer_age AS DOUBLE)) END AS correlation
FROM cleaned WHERE quantity IS NOT NULL AND customer_age IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_a, 'amount' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 THEN corr(CAST(quantity AS DOUBLE), CAST(amount AS DOUBLE)) END AS correlation
FROM cleaned WHERE quantity IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'quantity' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 THEN corr(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) END AS correlation
FROM cleaned WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'unit_price' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 THEN 1.0 END AS correlation
FROM cleaned WHERE unit_price IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'customer_age' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 THEN corr(CAST(unit_price AS DOUBLE), CAST(customer_age AS DOUBLE)) END AS correlation
FROM cleaned WHERE unit_price IS NOT NULL AND customer_age IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_a, 'amount' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 THEN corr(CAST(unit_price AS DOUBLE), CAST(amount AS DOUBLE)) END AS correlation
FROM cleaned WHERE unit_price IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'customer_age' AS column_a, 'quantity' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 THEN corr(CAST(customer_age AS DOUBLE), CAST(quantity AS DOUBLE)) END AS correlation
FROM cleaned WHERE customer_age IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT 'customer_age' AS column_a, 'unit_price' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 THEN corr(CAST(customer_age AS DOUBLE), CAST(unit_price AS DOUBLE)) END AS correlation
FROM cleaned WHERE customer_age IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'customer_age' AS column_a, 'customer_age' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 THEN 1.0 END AS correlation
FROM cleaned WHERE customer_age IS NOT NULL AND customer_age IS NOT NULL
UNION ALL
SELECT 'customer_age' AS column_a, 'amount' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 THEN corr(CAST(customer_age AS DOUBLE), CAST(amount AS DOUBLE)) END AS correlation
FROM cleaned WHERE customer_age IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'quantity' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 AND stddev_samp(CAST(quantity AS DOUBLE)) > 0 THEN corr(CAST(amount AS DOUBLE), CAST(quantity AS DOUBLE)) END AS correlation
FROM cleaned WHERE amount IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'unit_price' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 AND stddev_samp(CAST(unit_price AS DOUBLE)) > 0 THEN corr(CAST(amount AS DOUBLE), CAST(unit_price AS DOUBLE)) END AS correlation
FROM cleaned WHERE amount IS NOT NULL AND unit_price IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'customer_age' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 AND stddev_samp(CAST(customer_age AS DOUBLE)) > 0 THEN corr(CAST(amount AS DOUBLE), CAST(customer_age AS DOUBLE)) END AS correlation
FROM cleaned WHERE amount IS NOT NULL AND customer_age IS NOT NULL
UNION ALL
SELECT 'amount' AS column_a, 'amount' AS column_b, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 AND stddev_samp(CAST(amount AS DOUBLE)) > 0 THEN 1.0 END AS correlation
FROM cleaned WHERE amount IS NOT NULL AND amount IS NOT NULL
