-- Distinct delivered rows.
SELECT DISTINCT id, AcceptedAnswerId, AnswerCount, Body, CommentCount, CreationDate, FavoriteCount, LastEditDate, LastEditorDisplayName, LastEditorUserId, OwnerUserId, ParentId, PostTypeId, Score, Tags, Title, ViewCount, source_file, landed_at FROM posts
