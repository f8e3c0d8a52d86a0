-- Every sale row with null region and category replaced by the filler labels.
SELECT order_id, order_date, coalesce(region, '미상') AS region, coalesce(category, '미분류') AS category,
       product_name, quantity, unit_price, payment_method, customer_age, customer_gender, amount
FROM sale_records
