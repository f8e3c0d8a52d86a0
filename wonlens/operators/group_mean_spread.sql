-- Lowest and highest regional mean amount and their relative gap.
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
means AS (SELECT region, avg(amount) AS mean FROM cleaned GROUP BY region)
SELECT (SELECT count(*) FROM means) AS groups,
       (SELECT region FROM means ORDER BY mean, region LIMIT 1) AS min_group,
       (SELECT min(mean) FROM means) AS min_mean,
       (SELECT region FROM means ORDER BY mean DESC, region LIMIT 1) AS max_group,
       (SELECT max(mean) FROM means) AS max_mean,
       CASE WHEN (SELECT min(mean) FROM means) <> 0
            THEN ((SELECT max(mean) FROM means) - (SELECT min(mean) FROM means)) / (SELECT min(mean) FROM means) END AS relative_gap
