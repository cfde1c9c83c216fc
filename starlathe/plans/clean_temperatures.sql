-- Home-country monthly city temperatures.
SELECT * FROM (SELECT dt, city, min({'a': latitude, 'b': longitude, 't': t, 'u': u}).a AS latitude, min({'a': latitude, 'b': longitude, 't': t, 'u': u}).b AS longitude,
        min({'a': latitude, 'b': longitude, 't': t, 'u': u}).t AS average_temperature, min({'a': latitude, 'b': longitude, 't': t, 'u': u}).u AS average_temperature_uncertainty
 FROM (SELECT dt, city, latitude, longitude, round_even(average_temperature, 3) AS t,
              round_even(average_temperature_uncertainty, 3) AS u
       FROM temperature_readings WHERE country = 'United States' AND average_temperature IS NOT NULL)
 GROUP BY dt, city)
