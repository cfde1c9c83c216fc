-- Summary statistics of raw numeric arrival fields.
SELECT 'i94bir' AS column_name, count(i94bir) AS count, avg(i94bir) AS mean, CASE WHEN count(i94bir) >= 2 THEN stddev_samp(i94bir) END AS stddev, min(i94bir) AS min, quantile_cont(i94bir, 0.25) AS p25, quantile_cont(i94bir, 0.5) AS p50, quantile_cont(i94bir, 0.75) AS p75, max(i94bir) AS max FROM arrival_records
UNION ALL
SELECT 'biryear' AS column_name, count(biryear) AS count, avg(biryear) AS mean, CASE WHEN count(biryear) >= 2 THEN stddev_samp(biryear) END AS stddev, min(biryear) AS min, quantile_cont(biryear, 0.25) AS p25, quantile_cont(biryear, 0.5) AS p50, quantile_cont(biryear, 0.75) AS p75, max(biryear) AS max FROM arrival_records
UNION ALL
SELECT 'arrdate' AS column_name, count(arrdate) AS count, avg(arrdate) AS mean, CASE WHEN count(arrdate) >= 2 THEN stddev_samp(arrdate) END AS stddev, min(arrdate) AS min, quantile_cont(arrdate, 0.25) AS p25, quantile_cont(arrdate, 0.5) AS p50, quantile_cont(arrdate, 0.75) AS p75, max(arrdate) AS max FROM arrival_records
UNION ALL
SELECT 'depdate' AS column_name, count(depdate) AS count, avg(depdate) AS mean, CASE WHEN count(depdate) >= 2 THEN stddev_samp(depdate) END AS stddev, min(depdate) AS min, quantile_cont(depdate, 0.25) AS p25, quantile_cont(depdate, 0.5) AS p50, quantile_cont(depdate, 0.75) AS p75, max(depdate) AS max FROM arrival_records
UNION ALL
SELECT 'admnum' AS column_name, count(admnum) AS count, avg(admnum) AS mean, CASE WHEN count(admnum) >= 2 THEN stddev_samp(admnum) END AS stddev, min(admnum) AS min, quantile_cont(admnum, 0.25) AS p25, quantile_cont(admnum, 0.5) AS p50, quantile_cont(admnum, 0.75) AS p75, max(admnum) AS max FROM arrival_records
