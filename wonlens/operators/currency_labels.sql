-- Korean money labels of group totals and means.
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
),
labelled AS (
    SELECT region, category, total, mean,
           CASE WHEN abs(total) >= 1e12 THEN format('{:,.2f}', total / 1e12) || '조원'
                WHEN abs(total) >= 1e8 THEN format('{:,.1f}', total / 1e8) || '억원'
                WHEN abs(total) >= 1e4 THEN format('{:,.1f}', total / 1e4) || '만원'
                ELSE format('{:,.0f}', total) || '원' END AS total_label,
           CASE WHEN abs(mean) >= 1e12 THEN format('{:,.2f}', mean / 1e12) || '조원'
                WHEN abs(mean) >= 1e8 THEN format('{:,.1f}', mean / 1e8) || '억원'
                WHEN abs(mean) >= 1e4 THEN format('{:,.1f}', mean / 1e4) || '만원'
                ELSE format('{:,.0f}', mean) || '원' END AS mean_label
    FROM groups
)
SELECT region, category, total, total_label, mean_label FROM labelled
