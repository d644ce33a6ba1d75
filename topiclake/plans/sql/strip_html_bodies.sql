-- Bodies with one-line HTML tags deleted, per distinct (id, landed_at).
SELECT DISTINCT id, landed_at, regexp_replace(Body, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g') AS body FROM posts
