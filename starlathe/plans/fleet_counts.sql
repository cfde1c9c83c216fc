-- Rides per bike.
SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid
