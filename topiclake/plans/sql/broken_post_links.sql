-- One part per link column; an accepted answer must also name the question as its parent.
WITH current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY (LastEditDate IS NOT NULL) DESC, LastEditDate DESC, landed_at DESC) AS rn
    FROM posts)
  WHERE rn = 1
)
SELECT id, 'AcceptedAnswerId' AS link, AcceptedAnswerId AS target,
       CASE WHEN AcceptedAnswerId NOT IN (SELECT id FROM current_posts) THEN 'missing' ELSE 'other_question' END AS reason
FROM current_posts q
WHERE AcceptedAnswerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_posts a WHERE a.id = q.AcceptedAnswerId AND a.ParentId = q.id)
UNION ALL
SELECT id, 'ParentId', ParentId, 'missing' FROM current_posts
WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT id FROM current_posts)
UNION ALL
SELECT id, 'OwnerUserId', OwnerUserId, 'missing' FROM current_posts
WHERE OwnerUserId IS NOT NULL AND OwnerUserId NOT IN (SELECT id FROM users)
UNION ALL
SELECT id, 'LastEditorUserId', LastEditorUserId, 'missing' FROM current_posts
WHERE LastEditorUserId IS NOT NULL AND LastEditorUserId NOT IN (SELECT id FROM users)
