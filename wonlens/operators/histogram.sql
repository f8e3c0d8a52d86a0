-- Fifty equal-width bins of cleaned amounts, empty bins included.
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
span AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 50 AS width FROM cleaned),
guess AS (
    SELECT amount AS x, CAST(least(greatest(floor((amount - (SELECT lo FROM span)) / (SELECT width FROM span)), 0), 49) AS INTEGER) AS g
    FROM cleaned
),
binned AS (
    SELECT CASE WHEN g > 0 AND x < (SELECT lo FROM span) + g * (SELECT width FROM span) THEN g - 1
                WHEN g < 49 AND x >= (SELECT lo FROM span) + (g + 1) * (SELECT width FROM span) THEN g + 1
                ELSE g END AS bin
    FROM guess
)
SELECT CAST(b.i AS INTEGER) AS bin, (SELECT lo FROM span) + b.i * (SELECT width FROM span) AS bin_lo,
       CASE WHEN b.i = 49 THEN (SELECT hi FROM span) ELSE (SELECT lo FROM span) + (b.i + 1) * (SELECT width FROM span) END AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = b.i) AS count
FROM range(50) AS b(i)
