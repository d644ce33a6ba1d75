-- Points of every user for every unanswered question, then the five best.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
),
questions AS (
  SELECT id, OwnerUserId, AcceptedAnswerId,
         list_distinct(list_filter(regexp_extract_all(Tags, '<([^>]*)>', 1), lambda x: x <> '')) AS tags
  FROM current_posts WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Question')
),
answers AS (SELECT ParentId FROM current_posts WHERE PostTypeId IN (SELECT id FROM post_types WHERE Type = 'Answer')),
records AS (
  SELECT a.OwnerUserId AS user_id, tag, count(*) AS n
  FROM (SELECT AcceptedAnswerId, unnest(tags) AS tag FROM questions) q
  JOIN current_posts a ON a.id = q.AcceptedAnswerId
  WHERE a.OwnerUserId IN (SELECT id FROM users)
  GROUP BY ALL
),
points AS (
  SELECT q.id, r.user_id, CAST(sum(r.n) AS BIGINT) AS points
  FROM (SELECT id, OwnerUserId, unnest(tags) AS tag FROM questions
        WHERE NOT EXISTS (SELECT 1 FROM answers WHERE ParentId = questions.id)) q
  JOIN records r USING (tag)
  WHERE r.user_id IS DISTINCT FROM q.OwnerUserId
  GROUP BY ALL
)
SELECT p.id, CAST(row_number() OVER best AS INTEGER) AS rank, user_id, DisplayName, points
FROM points p JOIN users u ON u.id = p.user_id
WINDOW best AS (PARTITION BY p.id ORDER BY points DESC, user_id)
QUALIFY rank <= 5
