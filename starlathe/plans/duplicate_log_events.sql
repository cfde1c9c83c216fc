-- Events delivered more than once.
SELECT sessionId AS session_id, itemInSession AS item_in_session, count(*) AS copies, min(source_file) AS source_file
FROM listen_log GROUP BY 1, 2 HAVING count(*) >= 2
