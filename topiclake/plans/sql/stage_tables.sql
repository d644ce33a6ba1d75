-- Rows of each staged table.
SELECT 'posts' AS "table", CAST(count(*) AS BIGINT) AS rows FROM posts
UNION ALL SELECT 'post_types', CAST(count(*) AS BIGINT) FROM post_types
UNION ALL SELECT 'users', CAST(count(*) AS BIGINT) FROM users
