-- Rows and columns of each exported dimension table.
SELECT 'post_types' AS "table", CAST(count(*) AS BIGINT) AS rows, 2 AS columns FROM post_types
UNION ALL
SELECT 'users', CAST(count(*) AS BIGINT), 12 FROM users
