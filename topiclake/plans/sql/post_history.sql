-- Every version that was the best of all rows landed by then, up to the landing of the next one.
WITH versions AS (SELECT DISTINCT * FROM posts),
current_once AS (
  SELECT v.* FROM versions v
  WHERE NOT EXISTS (
    SELECT 1 FROM versions e
    WHERE e.id = v.id AND e.landed_at < v.landed_at
      AND coalesce(e.LastEditDate, DATE '0001-01-01') > coalesce(v.LastEditDate, DATE '0001-01-01'))
)
SELECT c.*, (SELECT min(n.landed_at) FROM current_once n WHERE n.id = c.id AND n.landed_at > c.landed_at) AS valid_to
FROM current_once c
