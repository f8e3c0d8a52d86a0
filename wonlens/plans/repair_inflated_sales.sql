WITH valid AS (
    SELECT coalesce(category, '미분류') AS category, amount, quantity::DOUBLE * unit_price AS worth
    FROM sale_records WHERE amount IS NOT NULL AND NOT isnan(amount)
),
quartiles AS (
    SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM valid
),
repaired AS (
    SELECT category, amount, worth > 0 AND amount / nullif(worth, 0) BETWEEN 8 AND 15 AS inflated, worth,
           amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS kept
    FROM valid, quartiles
),
totals AS (
    SELECT category, count(*) FILTER (inflated) AS repaired_rows, sum(amount) AS raw_total,
           sum(CASE WHEN inflated THEN worth ELSE amount END) AS repaired_total,
           coalesce(sum(amount) FILTER (kept), 0) AS kept_total
    FROM repaired GROUP BY category
)
SELECT *, 1 - kept_total / nullif(repaired_total, 0) AS lost_share FROM totals
