-- Oldest and youngest riders.
SELECT g AS group_name, count(*) AS trips, min(birthyear) AS min_birthyear, max(birthyear) AS max_birthyear
FROM (SELECT *, CASE WHEN birthyear BETWEEN 1 AND 1945 THEN 'old' WHEN birthyear > 2000 THEN 'young' END AS g
      FROM bike_trips WHERE birthyear IS NOT NULL) WHERE g IS NOT NULL GROUP BY g
