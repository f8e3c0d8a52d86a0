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
    SELECT *, first_value(spelling) OVER (PARTITION BY column_name, family ORDER BY "rows" DESC, spelling) AS label FROM spellings
)
SELECT column_name, spelling, label, "rows" FROM named WHERE spelling <> label
