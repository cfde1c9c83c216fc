-- Cleaned country dictionary.
SELECT * FROM (SELECT CAST(code AS INTEGER) AS code, min(label) AS country FROM (
   SELECT trim(code) AS code,
          CASE WHEN contains(trim(label), ' Air Sea, and Not Reported')
               THEN trim(split_part(trim(label), ' Air Sea, and Not Reported', 1)) ELSE trim(label) END AS label
   FROM code_labels WHERE dictionary = 'country'
     AND regexp_full_match(trim(code), '[0-9]+')
     AND NOT coalesce(contains(lower(trim(label)), 'invalid'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'no country'), false)
     AND NOT coalesce(contains(lower(trim(label)), 'collapsed'), false)) GROUP BY 1)
