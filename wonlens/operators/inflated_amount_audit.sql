-- Inflated amounts (8 to 15 times quantity x unit price) among kept and removed rows.
WITH bounds AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
          FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)) AS q
),
considered AS (
    SELECT amount / (CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE)) AS ratio,
           CASE WHEN amount >= (SELECT lower FROM bounds) AND amount <= (SELECT upper FROM bounds)
                THEN 'kept' ELSE 'outlier' END AS verdict
    FROM sale_records
    WHERE amount IS NOT NULL AND NOT isnan(amount) AND CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) > 0
)
SELECT v.verdict, count(c.ratio) AS rows,
       count(c.ratio) FILTER (WHERE c.ratio >= 8 AND c.ratio <= 15) AS inflated,
       CASE WHEN count(c.ratio) > 0
            THEN count(c.ratio) FILTER (WHERE c.ratio >= 8 AND c.ratio <= 15) / count(c.ratio) END AS inflated_share,
       min(c.ratio) FILTER (WHERE c.ratio >= 8 AND c.ratio <= 15) AS min_ratio,
       max(c.ratio) FILTER (WHERE c.ratio >= 8 AND c.ratio <= 15) AS max_ratio
FROM (VALUES ('kept'), ('outlier')) AS v(verdict)
LEFT JOIN considered AS c ON c.verdict = v.verdict
GROUP BY v.verdict
