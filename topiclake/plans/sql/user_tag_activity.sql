-- Per author and tag: current questions asked and current answers given to questions carrying the tag.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
),
questions AS (
  SELECT id, OwnerUserId,
         list_distinct(list_filter(regexp_extract_all(Tags, '<([^>]*)>', 1), lambda x: x <> '')) AS tags
  FROM current_posts
  WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Question')
),
question_tags AS (SELECT id AS qid, unnest(tags) AS tag FROM questions),
asked AS (
  SELECT OwnerUserId AS user_id, tag, count(*) AS questions
  FROM (SELECT OwnerUserId, unnest(tags) AS tag FROM questions WHERE OwnerUserId IS NOT NULL)
  GROUP BY 1, 2
),
answered AS (
  SELECT a.OwnerUserId AS user_id, t.tag, count(*) AS answers
  FROM current_posts a JOIN question_tags t ON a.ParentId = t.qid
  WHERE a.PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Answer') AND a.OwnerUserId IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(q.user_id, a.user_id) AS user_id, coalesce(q.tag, a.tag) AS tag,
       CAST(coalesce(q.questions, 0) AS BIGINT) AS questions, CAST(coalesce(a.answers, 0) AS BIGINT) AS answers
FROM asked q FULL OUTER JOIN answered a ON q.user_id = a.user_id AND q.tag = a.tag
