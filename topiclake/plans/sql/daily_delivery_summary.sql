-- Per delivered file: rows, repeats, ids new to it and ids seen in earlier files.
WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows FROM posts GROUP BY source_file
),
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT id, AcceptedAnswerId, AnswerCount, Body, CommentCount, CreationDate, FavoriteCount, LastEditDate, LastEditorDisplayName, LastEditorUserId, OwnerUserId, ParentId, PostTypeId, Score, Tags, Title, ViewCount, source_file, landed_at FROM posts) GROUP BY source_file
),
file_ids AS (
  SELECT DISTINCT p.source_file, p.id, f.landed_at AS t FROM posts p JOIN files f USING (source_file)
),
first_seen AS (SELECT id, min(t) AS t0 FROM file_ids GROUP BY id)
SELECT f.source_file, f.landed_at, CAST(f.rows AS BIGINT) AS rows, CAST(f.rows - d.n AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE i.t <= s.t0) AS BIGINT) AS new_ids,
       CAST(count(*) FILTER (WHERE i.t > s.t0) AS BIGINT) AS seen_ids
FROM files f JOIN distinct_rows d USING (source_file) JOIN file_ids i USING (source_file) JOIN first_seen s USING (id)
GROUP BY f.source_file, f.landed_at, f.rows, d.n
