-- Cleaned home-country ports.
SELECT * FROM (SELECT code, min({'city': city, 'state': state}).city AS city, min({'city': city, 'state': state}).state AS state FROM (
   SELECT code, trim(split_part(l, ',', 1)) AS city,
          trim(regexp_replace(regexp_extract(l, '[^,]*$'), '\([^)]*\)', '', 'g')) AS state
   FROM (SELECT trim(code) AS code, replace(trim(label), '#ARPT', '') AS l
         FROM code_labels WHERE dictionary = 'port')
   WHERE NOT contains(lower(l), 'no port code') AND NOT contains(lower(l), 'collapsed') AND contains(l, ','))
 WHERE regexp_full_match(state, '[A-Z]{2}') GROUP BY code)
