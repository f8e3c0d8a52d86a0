WITH spellings AS (
    SELECT category AS spelling, lower(trim(nfc_normalize(category))) AS family, count(*) AS "rows"
    FROM sale_records WHERE category IS NOT NULL GROUP BY ALL
),
named AS (SELECT spelling, first_value(spelling) OVER (PARTITION BY family ORDER BY "rows" DESC, spelling) AS label FROM spellings),
sold AS (
    SELECT coalesce(n.label, '미분류') AS category, product_name, year(order_date) AS y, quantity, CAST(quantity AS DOUBLE) * unit_price AS value
    FROM sale_records AS s LEFT JOIN named AS n ON n.spelling = s.category
    WHERE quantity >= 1 AND (amount IS NULL OR amount >= 0) AND year(order_date) IN (2023, 2024)
),
products AS (
    SELECT category, product_name,
           sum(quantity) FILTER (y = 2023) AS u0, sum(quantity) FILTER (y = 2024) AS u1,
           sum(value) FILTER (y = 2023) AS v0, sum(value) FILTER (y = 2024) AS v1
    FROM sold GROUP BY ALL
),
kept AS (
    SELECT category, sum(u1 * (v1 / u1 - v0 / u0)) AS price_effect, (sum(u1) - sum(u0)) * sum(v0) / sum(u0) AS volume_effect,
           sum(u1 * v0 / u0) - sum(u1) * sum(v0) / sum(u0) AS mix_effect
    FROM products WHERE u0 IS NOT NULL AND u1 IS NOT NULL GROUP BY category
),
every AS (
    SELECT category, coalesce(sum(v0), 0) AS value_before, coalesce(sum(v1), 0) AS value_after,
           coalesce(sum(v1) FILTER (u0 IS NULL), 0) AS new_value, coalesce(sum(v0) FILTER (u1 IS NULL), 0) AS lost_value
    FROM products GROUP BY category
)
SELECT category, value_before, value_after, coalesce(price_effect, 0) AS price_effect, coalesce(volume_effect, 0) AS volume_effect,
       coalesce(mix_effect, 0) AS mix_effect, new_value, lost_value
FROM every LEFT JOIN kept USING (category)
