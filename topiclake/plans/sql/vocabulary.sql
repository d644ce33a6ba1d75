-- The 65,536 most frequent training terms, ties by term.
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
),
doc_rows AS (
  SELECT id, count(*) AS n_rows FROM examples GROUP BY id
),
doc_terms AS (
  -- Stop words: Spark MLlib's default English list (181 words), compared ignoring case.
  SELECT d.id, d.split, r.n_rows,
         list_filter(string_split(d.text, ' '), lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], lower(t))) AS filtered
  FROM docs d JOIN doc_rows r USING (id)
),
train_terms AS (
  SELECT term, n_rows FROM (SELECT unnest(filtered) AS term, n_rows FROM doc_terms WHERE split = 'train')
),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY cnt DESC, term) - 1 AS INTEGER) AS idx, cnt AS count
  FROM (SELECT term, CAST(sum(n_rows) AS BIGINT) AS cnt FROM train_terms GROUP BY term)
  QUALIFY row_number() OVER (ORDER BY cnt DESC, term) <= 65536
)
SELECT term, idx, count FROM vocab
