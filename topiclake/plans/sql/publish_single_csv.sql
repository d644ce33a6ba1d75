-- Tag counts in published order, numbered by line.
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
)
SELECT CAST(row_number() OVER (ORDER BY questions DESC, tag) AS INTEGER) AS line, tag, questions
FROM (SELECT tag, CAST(count(*) AS BIGINT) AS questions
      FROM (SELECT unnest(list_distinct(list_filter(regexp_extract_all(Tags, '<([^>]*)>', 1), lambda x: x <> ''))) AS tag FROM questions) GROUP BY tag)
