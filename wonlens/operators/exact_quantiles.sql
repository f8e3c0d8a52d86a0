-- Exact percentiles of the numeric sales columns.
SELECT 'quantity' AS column_name, CAST(unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS DOUBLE) AS p, count(x) AS n, unnest(quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[])) AS value
FROM (SELECT CAST(quantity AS DOUBLE) AS x FROM sale_records) AS v
UNION ALL
SELECT 'unit_price' AS column_name, CAST(unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS DOUBLE) AS p, count(x) AS n, unnest(quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[])) AS value
FROM (SELECT CAST(unit_price AS DOUBLE) AS x FROM sale_records) AS v
UNION ALL
SELECT 'customer_age' AS column_name, CAST(unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS DOUBLE) AS p, count(x) AS n, unnest(quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[])) AS value
FROM (SELECT CAST(customer_age AS DOUBLE) AS x FROM sale_records) AS v
UNION ALL
SELECT 'amount' AS column_name, CAST(unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS DOUBLE) AS p, count(x) AS n, unnest(quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[])) AS value
FROM (SELECT CASE WHEN NOT isnan(amount) THEN amount END AS x FROM sale_records) AS v
