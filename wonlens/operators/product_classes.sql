WITH bounds AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)) AS q
),
cleaned AS (
    SELECT product_name, date_trunc('month', order_date) AS month, quantity, amount FROM sale_records, bounds
    WHERE NOT isnan(amount) AND amount BETWEEN lower AND upper
),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM cleaned), (SELECT max(month) FROM cleaned), INTERVAL 1 MONTH)) AS month),
products AS (SELECT product_name, sum(amount) AS total FROM cleaned GROUP BY product_name),
demand AS (
    SELECT p.product_name, m.month, coalesce(sum(c.quantity), 0) AS units
    FROM products AS p CROSS JOIN months AS m LEFT JOIN cleaned AS c ON c.product_name = p.product_name AND c.month = m.month
    GROUP BY ALL
),
steady AS (SELECT product_name, stddev_samp(units) / avg(units) AS variation FROM demand GROUP BY product_name),
ranked AS (
    SELECT product_name, total, row_number() OVER by_total AS rank, sum(total) OVER by_total - total AS before, sum(total) OVER () AS overall
    FROM products WINDOW by_total AS (ORDER BY total DESC, product_name ROWS UNBOUNDED PRECEDING)
)
SELECT product_name, rank, total,
       CASE WHEN before < 0.8 * overall THEN 'A' WHEN before < 0.95 * overall THEN 'B' ELSE 'C' END AS value_class,
       variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked JOIN steady USING (product_name)
