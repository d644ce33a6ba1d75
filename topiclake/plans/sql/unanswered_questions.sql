-- Per tag and creation week: current questions, and those no current answer names as its parent.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
),
answered AS (
  SELECT DISTINCT ParentId AS qid FROM current_posts
  WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Answer') AND ParentId IS NOT NULL
),
questions AS (
  SELECT id, CAST(date_trunc('week', CreationDate) AS DATE) AS week,
         list_distinct(list_filter(regexp_extract_all(Tags, '<([^>]*)>', 1), lambda x: x <> '')) AS tags
  FROM current_posts
  WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Question')
)
SELECT tag, week, CAST(count(*) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE a.qid IS NULL) AS BIGINT) AS unanswered
FROM (SELECT id, week, unnest(tags) AS tag FROM questions) q LEFT JOIN answered a ON q.id = a.qid
GROUP BY tag, week
