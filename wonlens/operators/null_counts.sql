-- Missing values per column; NaN counts as missing in the amount.
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'customer_gender' AS column_name, count(*) FILTER (WHERE customer_gender IS NULL) AS nulls FROM sale_records
UNION ALL
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS nulls FROM sale_records
