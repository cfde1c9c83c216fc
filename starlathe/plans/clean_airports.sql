-- Main home-country airports on the international list.
SELECT * FROM (SELECT ident, type, name, elevation_ft, municipality, iata_code,
        CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS latitude,
        CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS longitude,
        regexp_replace(iso_region, '^US-', '') AS state
 FROM airports
 WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
   AND trim(iata_code) IN (SELECT trim(iata) FROM intl_airports WHERE iata IS NOT NULL)
   AND regexp_full_match(regexp_replace(iso_region, '^US-', ''), '[A-Z]{2}'))
