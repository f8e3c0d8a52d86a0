WITH bounds AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)) AS q
),
learned AS (SELECT s.* FROM sale_records AS s, bounds WHERE NOT isnan(amount) AND amount BETWEEN lower AND upper),
both_sides AS (
    SELECT 0 AS side, quantity, unit_price, customer_age, region, category, payment_method, customer_gender FROM learned
    UNION ALL SELECT 1, quantity, unit_price, customer_age, region, category, payment_method, customer_gender FROM pending_orders
),
cells AS (
    SELECT side, 'quantity' AS column_name, CAST(quantity AS BIGINT) AS number, NULL AS label FROM both_sides
    UNION ALL SELECT side, 'unit_price', unit_price, NULL FROM both_sides
    UNION ALL SELECT side, 'customer_age', customer_age, NULL FROM both_sides
    UNION ALL SELECT side, 'region', NULL, region FROM both_sides
    UNION ALL SELECT side, 'category', NULL, category FROM both_sides
    UNION ALL SELECT side, 'payment_method', NULL, payment_method FROM both_sides
    UNION ALL SELECT side, 'customer_gender', NULL, customer_gender FROM both_sides
),
limits AS (
    SELECT column_name, min(number) AS lo, max(number) AS hi,
           quantile_disc(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS tenths
    FROM cells WHERE side = 0 AND number IS NOT NULL GROUP BY column_name
),
binned AS (
    SELECT c.column_name, side, coalesce(label, CAST(len(list_filter(tenths, lambda t: t < number)) AS VARCHAR)) AS bin,
           side = 1 AND (number < lo OR number > hi OR label IS NOT NULL AND label NOT IN (SELECT label FROM cells WHERE side = 0 AND label IS NOT NULL AND column_name = c.column_name)) AS unseen
    FROM (SELECT * FROM cells) AS c LEFT JOIN limits AS l ON l.column_name = c.column_name AND c.number IS NOT NULL
),
bins AS (
    SELECT column_name, bin, count(*) FILTER (side = 0) AS e, count(*) FILTER (side = 1) AS a, count(*) FILTER (unseen) AS unseen
    FROM binned GROUP BY column_name, bin
),
shares AS (
    SELECT column_name, unseen, (e + 0.5) / (sum(e) OVER w + 0.5 * count(*) OVER w) AS e, (a + 0.5) / (sum(a) OVER w + 0.5 * count(*) OVER w) AS a
    FROM bins WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name, sum((a - e) * ln(a / e)) AS drift, CAST(sum(unseen) AS BIGINT) AS unseen_rows, sum((a - e) * ln(a / e)) >= 0.2 AS drifted
FROM shares GROUP BY column_name
