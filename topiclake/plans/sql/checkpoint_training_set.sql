-- The training examples, as reread from their checkpoint.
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
docs AS (
  SELECT id, trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(Body, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g'), 'http[^ \t\n\r\f\v]*', '', 'g'), '[^A-Za-z\[\\\]^_`]', ' ', 'g'), '\s+', ' ', 'g'))) AS text, string_split(trim(replace(replace(Tags, '<', ' '), '>', '')), ' ') AS parsed,
         CASE WHEN CAST(('0x' || substr(md5('20200819:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 = 9
              THEN 'test' ELSE 'train' END AS split
  FROM questions
  WHERE Body IS NOT NULL AND Tags IS NOT NULL
),
examples AS (
  SELECT id, CAST(pos AS INTEGER) AS pos, tag, text, split FROM (
    SELECT id, text, split, generate_subscripts(parsed, 1) - 1 AS pos, unnest(parsed) AS tag FROM docs)
  WHERE tag <> ''
)
SELECT id, pos, tag, text FROM examples
