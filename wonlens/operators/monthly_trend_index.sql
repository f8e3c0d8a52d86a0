-- Monthly total and daily average relative to their means over the months.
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
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS total,
           CAST(day(last_day(min(order_date))) AS INTEGER) AS days,
           sum(amount) / day(last_day(min(order_date))) AS daily_avg
    FROM cleaned GROUP BY 1
)
SELECT month, total, daily_avg,
       CASE WHEN avg(total) OVER () <> 0 THEN total / avg(total) OVER () END AS total_index,
       CASE WHEN avg(daily_avg) OVER () <> 0 THEN daily_avg / avg(daily_avg) OVER () END AS daily_index
FROM monthly
