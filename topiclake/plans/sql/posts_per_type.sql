-- Current posts and null bodies per post type, unknown types included.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
)
SELECT c.PostTypeId, t.Type, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE c.Body IS NULL) AS BIGINT) AS null_bodies
FROM current_posts c LEFT JOIN post_types t ON c.PostTypeId = t.id
GROUP BY c.PostTypeId, t.Type
