WITH versions AS (
    SELECT *, count(*) AS copies FROM sale_records GROUP BY ALL
),
orders AS (
    SELECT order_id, sum(copies) AS copies, count(*) AS versions,
           count(DISTINCT row(order_date, region, category, product_name, unit_price, payment_method, customer_age, customer_gender)) AS kinds
    FROM versions GROUP BY order_id
)
SELECT coalesce(sum(copies), 0)::BIGINT AS "rows",
       count(*) AS orders,
       coalesce(sum(copies - versions), 0)::BIGINT AS repeat_rows,
       count(*) FILTER (versions > 1 AND kinds = 1) AS resent_orders,
       coalesce(sum(versions - 1) FILTER (kinds = 1), 0)::BIGINT AS resent_rows,
       count(*) FILTER (kinds > 1) AS conflicting_orders,
       coalesce(sum(versions - 1) FILTER (kinds > 1), 0)::BIGINT AS conflicting_rows
FROM orders
