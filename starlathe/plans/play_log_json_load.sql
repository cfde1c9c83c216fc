WITH parsed AS (SELECT CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM log_lines)
SELECT DISTINCT CAST(j->>'$.sessionId' AS BIGINT) AS session_id, CAST(j->>'$.itemInSession' AS BIGINT) AS item_in_session,
       make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000) AS start_time, nullif(j->>'$.userId', '') AS user_id,
       j->>'$.level' AS level, j->>'$.page' AS page, j->>'$.artist' AS artist, j->>'$.song' AS song,
       CAST(j->>'$.length' AS DOUBLE) AS length
FROM parsed
WHERE json_type(j, '$.sessionId') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.itemInSession') IN ('UBIGINT', 'BIGINT')
  AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
