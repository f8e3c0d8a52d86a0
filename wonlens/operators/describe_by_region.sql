-- Summary statistics of raw amounts per region label before cleaning.
SELECT region, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM (SELECT coalesce(region, '미상') AS region, CASE WHEN NOT isnan(amount) THEN amount END AS x FROM sale_records) AS v
GROUP BY region
