-- Current questions per unordered pair of distinct tag names.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
),
questions AS (
  SELECT * FROM current_posts
  WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Question')
),
q AS (SELECT id, unnest(list_distinct(list_filter(regexp_extract_all(Tags, '<([^>]*)>', 1), lambda x: x <> ''))) AS tag FROM questions)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS questions
FROM q a JOIN q b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
