SELECT p.post_id, p.text, r.replies FROM post_archive p
JOIN (SELECT in_reply_to_status_id AS id, count(*) AS replies FROM post_archive WHERE in_reply_to_status_id <> post_id GROUP BY 1) r ON p.post_id = r.id
