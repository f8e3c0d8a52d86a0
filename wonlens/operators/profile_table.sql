-- Position, stored type, row count and non-missing values of every column.
SELECT CAST(1 AS INTEGER) AS position, 'order_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (order_id IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'order_date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (order_date IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'region' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (region IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'category' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (category IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'product_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (product_name IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'quantity' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (quantity IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'unit_price' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (unit_price IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'payment_method' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (payment_method IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'customer_age' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (customer_age IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'customer_gender' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (customer_gender IS NULL)) AS non_missing FROM sale_records
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'amount' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE NOT (amount IS NULL OR isnan(amount))) AS non_missing FROM sale_records
