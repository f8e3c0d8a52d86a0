WITH labels AS (
    SELECT 'region' AS column_name, region AS spelling FROM sale_records
    UNION ALL SELECT 'category', category FROM sale_records
    UNION ALL SELECT 'payment_method', payment_method FROM sale_records
    UNION ALL SELECT 'customer_gender', customer_gender FROM sale_records
),
spellings AS (
    SELECT column_name, spelling, lower(trim(nfc_normalize(spelling))) AS family, count(*) AS "rows"
    FROM labels WHERE spelling IS NOT NULL GROUP BY ALL
),
named AS (
    SELECT column_name, spelling, first_value(spelling) OVER (PARTITION BY column_name, family ORDER BY "rows" DESC, spelling) AS label FROM spellings
),
corrected AS (
    SELECT s.order_id, s.order_date, r.label AS region, c.label AS category, s.product_name, s.quantity, s.unit_price,
           p.label AS payment_method, s.customer_age, g.label AS customer_gender,
           CASE WHEN isnan(s.amount) THEN NULL
                WHEN s.quantity * s.unit_price > 0 AND s.amount BETWEEN 8.0 * s.quantity * s.unit_price AND 15.0 * s.quantity * s.unit_price
                THEN CAST(s.quantity * s.unit_price AS DOUBLE) ELSE s.amount END AS amount,
           s.region AS r0, s.category AS c0, s.payment_method AS p0, s.customer_gender AS g0, s.amount AS a0
    FROM sale_records AS s
    LEFT JOIN named AS r ON r.column_name = 'region' AND r.spelling = s.region
    LEFT JOIN named AS c ON c.column_name = 'category' AND c.spelling = s.category
    LEFT JOIN named AS p ON p.column_name = 'payment_method' AND p.spelling = s.payment_method
    LEFT JOIN named AS g ON g.column_name = 'customer_gender' AND g.spelling = s.customer_gender
),
merged AS (
    SELECT order_id, order_date, region, category, product_name, quantity, unit_price, payment_method, customer_age, customer_gender, amount,
           count(*) AS copies,
           bool_or(region IS DISTINCT FROM r0 OR category IS DISTINCT FROM c0 OR payment_method IS DISTINCT FROM p0
                   OR customer_gender IS DISTINCT FROM g0 OR amount IS DISTINCT FROM a0) AS changed
    FROM corrected GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'review' ELSE 'accepted' END AS status FROM merged
