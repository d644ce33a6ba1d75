-- Distinct delivered rows of questions with their type name.
SELECT DISTINCT p.*, t.Type
FROM posts p JOIN post_types t ON p.PostTypeId = t.id
WHERE t.Type = 'Question'
