-- Arrivals per citizenship country and age band.
SELECT cc.country, CASE WHEN age >= 70 THEN '70+' WHEN age >= 55 THEN '55-70' WHEN age >= 40 THEN '40-55'
                        WHEN age >= 30 THEN '30-40' WHEN age >= 18 THEN '18-30' WHEN age >= 0 THEN '0-18' END AS band,
       count(*) AS arrivals
FROM (SELECT CAST(cicid AS BIGINT) AS cicid, CAST(trunc(i94cit) AS INTEGER) AS CoC, CAST(trunc(i94res) AS INTEGER) AS CoR,
        i94port AS PoE, i94addr AS landing_state, CAST(trunc(coalesce(i94bir, 0)) AS INTEGER) AS age,
        visapost AS visa_issued_in, occup, CAST(trunc(coalesce(biryear, 0)) AS INTEGER) AS biryear,
        CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS gender, airline,
        CAST(trunc(coalesce(admnum, 0)) AS BIGINT) AS admnum, fltno, visatype,
        CASE CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' END AS arrival_mode,
        CASE CAST(trunc(coalesce(i94visa, 0)) AS INTEGER) WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visit_purpose,
        arr AS arrival_dt, dep AS departure_dt, CAST(date_diff('day', arr, dep) AS INTEGER) AS DaysinUS,
        CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS added_to_i94,
        CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS allowed_until,
        CASE WHEN dep IS NULL THEN 'entry' ELSE 'exit' END AS entry_exit, CAST(month(arr) AS INTEGER) AS month
 FROM (SELECT *, CASE WHEN trunc(coalesce(arrdate, 0)) = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arr,
              CASE WHEN trunc(coalesce(depdate, 0)) = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS dep
       FROM (SELECT DISTINCT ON (cicid) * FROM arrival_records)
       WHERE matflag IS NOT NULL AND gender IS NOT NULL AND i94mode IN (1, 2, 3)
         AND trim(visatype) IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'visatype')
         AND i94cit IN (SELECT code FROM (SELECT CAST(code AS INTEGER) AS code, min(label) AS country FROM (
   SELECT trim(code) AS code,
          CASE WHEN contains(trim(label), ' Air Sea, and Not Reported')
               THEN trim(split_part(trim(label), ' Air Sea, and Not Reported', 1)) ELSE trim(label) END AS label
   FROM code_labels WHERE dictionary = 'country'
     AND regexp_full_match(trim(code), '[0-9]+')
     AND NOT coalesce(contains(lower(trim(label)), 'invalid'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'no country'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'collapsed'), false)) GROUP BY 1)) AND i94res IN (SELECT code FROM (SELECT CAST(code AS INTEGER) AS code, min(label) AS country FROM (
   SELECT trim(code) AS code,
          CASE WHEN contains(trim(label), ' Air Sea, and Not Reported')
               THEN trim(split_part(trim(label), ' Air Sea, and Not Reported', 1)) ELSE trim(label) END AS label
   FROM code_labels WHERE dictionary = 'country'
     AND regexp_full_match(trim(code), '[0-9]+')
     AND NOT coalesce(contains(lower(trim(label)), 'invalid'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'no country'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'collapsed'), false)) GROUP BY 1))
         AND i94port IN (SELECT code FROM (SELECT code, min({'city': city, 'state': state}).city AS city, min({'city': city, 'state': state}).state AS state FROM (
   SELECT code, trim(split_part(l, ',', 1)) AS city,
          trim(regexp_replace(regexp_extract(l, '[^,]*$'), '\([^)]*\)', '', 'g')) AS state
   FROM (SELECT trim(code) AS code, replace(trim(label), '#ARPT', '') AS l
         FROM code_labels WHERE dictionary = 'port')
   WHERE NOT contains(lower(l), 'no port code') AND NOT contains(lower(l), 'collapsed') AND contains(l, ','))
 WHERE regexp_full_match(state, '[A-Z]{2}') GROUP BY code) WHERE state IN (SELECT state FROM (SELECT ident, type, name, elevation_ft, municipality, iata_code,
        CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS latitude,
        CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS longitude,
        regexp_replace(iso_region, '^US-', '') AS state
 FROM airports
 WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
   AND trim(iata_code) IN (SELECT trim(iata) FROM intl_airports WHERE iata IS NOT NULL)
   AND regexp_full_match(regexp_replace(iso_region, '^US-', ''), '[A-Z]{2}')))))
 WHERE NOT coalesce(dep < arr, false)) c LEFT JOIN (SELECT CAST(code AS INTEGER) AS code, min(label) AS country FROM (
   SELECT trim(code) AS code,
          CASE WHEN contains(trim(label), ' Air Sea, and Not Reported')
               THEN trim(split_part(trim(label), ' Air Sea, and Not Reported', 1)) ELSE trim(label) END AS label
   FROM code_labels WHERE dictionary = 'country'
     AND regexp_full_match(trim(code), '[0-9]+')
     AND NOT coalesce(contains(lower(trim(label)), 'invalid'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'no country'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'collapsed'), false)) GROUP BY 1) cc ON cc.code = c.CoC GROUP BY 1, 2
