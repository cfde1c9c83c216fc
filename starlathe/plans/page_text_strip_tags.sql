-- Page text without markup tags.
SELECT page_id, regexp_replace(html, '<[^<]+?>', '', 'g') AS text FROM pages
