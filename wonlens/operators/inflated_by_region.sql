-- Share of inflated amounts per region label, before cleaning.
SELECT region, count(*) AS rows, count(*) FILTER (WHERE ratio >= 8 AND ratio <= 15) AS inflated,
       count(*) FILTER (WHERE ratio >= 8 AND ratio <= 15) / count(*) AS inflated_share
FROM (SELECT coalesce(region, '미상') AS region,
             amount / (CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE)) AS ratio
      FROM sale_records
      WHERE amount IS NOT NULL AND NOT isnan(amount) AND CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) > 0) AS v
GROUP BY region
