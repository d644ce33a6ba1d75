-- Bodies cleaned to the classifier's text, per distinct (id, landed_at).
SELECT DISTINCT id, landed_at, trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(Body, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g'), 'http[^ \t\n\r\f\v]*', '', 'g'), '[^A-Za-z\[\\\]^_`]', ' ', 'g'), '\s+', ' ', 'g'))) AS text FROM posts
