-- Raw codes missing from their dictionary.
SELECT 'i94cit' AS column_name, v AS code, count(*) AS rows FROM (SELECT CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'country') GROUP BY v
UNION ALL
SELECT 'i94res' AS column_name, v AS code, count(*) AS rows FROM (SELECT CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'country') GROUP BY v
UNION ALL
SELECT 'i94port' AS column_name, v AS code, count(*) AS rows FROM (SELECT i94port AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'port') GROUP BY v
UNION ALL
SELECT 'i94addr' AS column_name, v AS code, count(*) AS rows FROM (SELECT i94addr AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'state') GROUP BY v
UNION ALL
SELECT 'visapost' AS column_name, v AS code, count(*) AS rows FROM (SELECT visapost AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'visapost') GROUP BY v
UNION ALL
SELECT 'airline' AS column_name, v AS code, count(*) AS rows FROM (SELECT airline AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'airline') GROUP BY v
UNION ALL
SELECT 'visatype' AS column_name, v AS code, count(*) AS rows FROM (SELECT visatype AS v FROM arrival_records) WHERE v IS NOT NULL AND v NOT IN (SELECT trim(code) FROM code_labels WHERE dictionary = 'visatype') GROUP BY v
