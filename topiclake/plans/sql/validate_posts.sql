-- Quality reasons per distinct delivered row.
SELECT id, landed_at, reasons, len(reasons) = 0 AS valid FROM (
  SELECT DISTINCT p.id, p.landed_at,
    list_filter([
      CASE WHEN p.Body IS NULL THEN 'null_body' END,
      CASE WHEN t.id IS NULL THEN 'unknown_type' END,
      CASE WHEN t.Type = 'Question' AND coalesce(len(list_distinct(list_filter(regexp_extract_all(p.Tags, '<([^>]*)>', 1), lambda x: x <> ''))), 0) = 0 THEN 'missing_tags' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM posts p LEFT JOIN post_types t ON p.PostTypeId = t.id)
