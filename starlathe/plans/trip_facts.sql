-- Longest, shortest and mean trip per bike.
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(CAST(tripduration AS DOUBLE)) AS average_tripduration FROM bike_trips GROUP BY bikeid
