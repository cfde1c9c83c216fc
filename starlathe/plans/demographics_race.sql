-- One count column per race.
SELECT city, state_code,
       coalesce(sum(count) FILTER (WHERE race = 'White'), 0) AS white,
       coalesce(sum(count) FILTER (WHERE race = 'Black or African-American'), 0) AS black,
       coalesce(sum(count) FILTER (WHERE race = 'Hispanic or Latino'), 0) AS hispanic,
       coalesce(sum(count) FILTER (WHERE race = 'Asian'), 0) AS asian,
       coalesce(sum(count) FILTER (WHERE race = 'American Indian and Alaska Native'), 0) AS native
FROM (SELECT DISTINCT * FROM city_demographics) GROUP BY city, state_code
