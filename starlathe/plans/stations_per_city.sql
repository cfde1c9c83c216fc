-- Stations per city.
SELECT city, count(*) AS stations FROM bike_stations GROUP BY city
