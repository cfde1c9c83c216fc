-- Departures and arrivals per station name.
WITH dep AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
     arr AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
     nm AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT station_id, station_name, num_departures, num_arrivals FROM nm JOIN dep USING (station_id) JOIN arr USING (station_id)
WHERE num_arrivals > 0
