-- Largest race group and dominant gender per city.
WITH d AS (SELECT DISTINCT * FROM city_demographics),
     top AS (SELECT * FROM d WHERE count IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY city, state_code ORDER BY count DESC, race) = 1),
     firstr AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY city, state_code ORDER BY race) = 1),
     pick AS (SELECT f.city, f.state_code, t.race, t.count,
                     coalesce(t.male_population, CASE WHEN t.race IS NULL THEN f.male_population END) AS m,
                     coalesce(t.female_population, CASE WHEN t.race IS NULL THEN f.female_population END) AS w
              FROM firstr f LEFT JOIN top t ON t.city = f.city AND t.state_code = f.state_code)
SELECT city, state_code, race, CAST(count AS BIGINT) AS race_count,
       CASE WHEN m IS NULL OR w IS NULL THEN NULL WHEN m > w THEN 'male' WHEN m < w THEN 'female' ELSE 'equal' END AS dominant_gender
FROM pick
